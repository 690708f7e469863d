WITH july AS (
    SELECT id_producto, min(stock_cierre)::DECIMAL(38, 4) AS closing
    FROM {{close_month}} GROUP BY ALL
),
august AS (
    SELECT id_producto, sum(cantidad) AS sold
    FROM (
        FROM typed_detalle_ventas
        WHERE recibido > TIMESTAMP '2024-08-01 09:00:00'
          AND recibido <= TIMESTAMP '2024-09-01 09:00:00'
        UNION ALL BY NAME
        FROM typed_detalle_ventas_nuevas
    )
    GROUP BY ALL
),
loaded AS (
    SELECT id_producto, count(*) AS new_lines,
           count(DISTINCT id_venta) FILTER (id_venta IN (SELECT id_venta FROM typed_ventas_nuevas))
               AS new_sales
    FROM typed_detalle_ventas_nuevas
    GROUP BY id_producto
)
SELECT id_producto, closing::DOUBLE AS stock_julio,
       (closing - coalesce(sold, 0))::DOUBLE AS stock_agosto,
       coalesce(new_lines, 0) AS lineas_cargadas, coalesce(new_sales, 0) AS ventas_cargadas
FROM july LEFT JOIN august USING (id_producto) LEFT JOIN loaded USING (id_producto)
