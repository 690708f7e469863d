WITH all_rows AS (
    SELECT 'categorias' AS tabla, NULL::TIMESTAMP AS recibido, to_json(t) AS cells
    FROM categorias AS t
    UNION ALL SELECT 'productos', NULL, to_json(t) FROM productos AS t
    UNION ALL SELECT 'snapshots_inventario', NULL, to_json(t) FROM snapshots_inventario AS t
    UNION ALL SELECT 'gastos', recibido, to_json(t) FROM gastos AS t
    UNION ALL SELECT 'ventas', recibido, to_json(t) FROM ventas AS t
    UNION ALL SELECT 'ventas_historicas', recibido, to_json(t) FROM ventas_historicas AS t
    UNION ALL SELECT 'detalle_ventas', recibido, to_json(t) FROM detalle_ventas AS t
    UNION ALL SELECT 'detalle_ventas_historicas', recibido, to_json(t)
    FROM detalle_ventas_historicas AS t
)
SELECT tabla, recibido,
       [name FOR name IN json_keys(cells)
        IF name <> 'recibido' AND regexp_matches(cells ->> name, '[^\t-\r\x85\pZ]')]
           AS columnas_llenas
FROM all_rows
WHERE NOT coalesce(regexp_matches(cells ->> json_keys(cells)[1], '[^\t-\r\x85\pZ]'), false)
