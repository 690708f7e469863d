SELECT id_producto, sum(units)::DOUBLE AS total_vendido
FROM lines
WHERE NOT archivada AND id_producto IS NOT NULL
GROUP BY id_producto
