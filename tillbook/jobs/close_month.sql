WITH taken AS (FROM typed_snapshots_inventario WHERE mes = '2024-07' AND id_producto IS NOT NULL),
batch AS (
    SELECT id_producto, sum(units) AS closed FROM lines
    WHERE NOT archivada AND recibido <= TIMESTAMP '2024-08-01 09:00:00'
    GROUP BY ALL
)
SELECT id_producto, mes, stock_cierre::DOUBLE AS stock_cierre FROM taken
UNION ALL
SELECT id_producto, '2024-07', (base - coalesce(closed, 0))::DOUBLE
FROM stock LEFT JOIN batch USING (id_producto)
WHERE NOT EXISTS (FROM taken)
