WITH closes AS (
    SELECT id_producto, mes, TRY_CAST(mes || '-01 09:00:00' AS TIMESTAMP) AS opened,
           min(stock_cierre) AS closing
    FROM typed_snapshots_inventario
    WHERE regexp_full_match(mes, '\d{4}-(0[1-9]|1[0-2])') AND stock_cierre IS NOT NULL
    GROUP BY ALL
)
SELECT c.id_producto, c.mes, earlier.closing::DOUBLE AS stock_anterior,
       coalesce(sum(units), 0)::DOUBLE AS vendido, c.closing::DOUBLE AS stock_cierre,
       (c.closing - earlier.closing + coalesce(sum(units), 0))::DOUBLE AS movimiento
FROM closes AS c
JOIN closes AS earlier
    ON earlier.id_producto = c.id_producto AND earlier.opened = c.opened - INTERVAL 1 MONTH
LEFT JOIN (FROM lines WHERE archivada) AS l
    ON l.id_producto = c.id_producto
    AND recibido > c.opened AND recibido <= c.opened + INTERVAL 1 MONTH
GROUP BY c.id_producto, c.mes, earlier.closing, c.closing
