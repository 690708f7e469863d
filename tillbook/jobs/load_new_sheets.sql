SELECT 'ventas' AS tabla, count(*) AS filas FROM ventas_nuevas
UNION ALL
SELECT 'detalle_ventas', count(*) FROM detalle_ventas_nuevas
