SELECT 'ventas' AS tabla, recibido::DATE AS dia, count(*) AS filas,
       count(DISTINCT t) AS filas_distintas
FROM ventas AS t GROUP BY ALL
UNION ALL
SELECT 'detalle_ventas', recibido::DATE, count(*), count(DISTINCT t)
FROM detalle_ventas AS t GROUP BY ALL
UNION ALL
SELECT 'gastos', recibido::DATE, count(*), count(DISTINCT t) FROM gastos AS t GROUP BY ALL
