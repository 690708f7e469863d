WITH last_sold AS (
    SELECT id_producto, max(dia) AS ultima_venta FROM pairs WHERE dated AND units > 0 GROUP BY ALL
)
SELECT id_producto, nombre, ultima_venta, on_hand::DOUBLE AS stock_actual,
       (on_hand * coalesce(precio_compra, 0))::DOUBLE AS capital
FROM stock LEFT JOIN last_sold USING (id_producto)
WHERE on_hand > 0 AND (ultima_venta IS NULL OR ultima_venta < DATE '2024-05-04')
