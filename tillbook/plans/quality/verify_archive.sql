WITH sides AS (
    SELECT 'ventas' AS tabla, recibido, 'current' AS side FROM ventas
    UNION ALL SELECT 'ventas', recibido, 'archive' FROM ventas_historicas
    UNION ALL SELECT 'ventas', recibido, 'both'
    FROM (FROM ventas INTERSECT ALL FROM ventas_historicas)
    UNION ALL SELECT 'detalle_ventas', recibido, 'current' FROM detalle_ventas
    UNION ALL SELECT 'detalle_ventas', recibido, 'archive' FROM detalle_ventas_historicas
    UNION ALL SELECT 'detalle_ventas', recibido, 'both'
    FROM (FROM detalle_ventas INTERSECT ALL FROM detalle_ventas_historicas)
)
SELECT tabla, recibido::DATE AS dia, count(*) FILTER (side = 'current') AS filas,
       count(*) FILTER (side = 'both') AS archivadas, filas - archivadas AS faltantes,
       count(*) FILTER (side = 'archive') - archivadas AS solo_en_archivo, faltantes = 0 AS purgable
FROM sides
GROUP BY tabla, dia
HAVING filas > 0
