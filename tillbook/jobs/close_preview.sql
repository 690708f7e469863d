WITH current_rows AS (
    SELECT *, recibido <= TIMESTAMP '2024-08-01 09:00:00' AS taken
    FROM (
        SELECT 'ventas' AS tabla, id_venta AS id, recibido FROM typed_ventas
        UNION ALL
        SELECT 'detalle_ventas', id_detalle, recibido FROM typed_detalle_ventas
    )
)
SELECT tabla, strftime(recibido, '%Y-%m') AS mes, count(*) FILTER (taken) AS por_archivar,
       count(*) FILTER (taken AND id IS NULL) AS sin_id, count(*) FILTER (NOT taken) AS posteriores
FROM current_rows
GROUP BY ALL
