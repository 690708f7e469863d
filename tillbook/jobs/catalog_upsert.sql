WITH last_edits AS (
    FROM typed_cambios_productos
    WHERE id_producto IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_producto ORDER BY editado DESC, id_cambio DESC) = 1
)
SELECT id_producto, id_categoria, nombre, precio_compra::DOUBLE AS precio_compra,
       precio_venta::DOUBLE AS precio_venta, stock_inicial::DOUBLE AS stock_inicial,
       stock_minimo::DOUBLE AS stock_minimo, id_cambio
FROM (
    FROM last_edits WHERE accion IS DISTINCT FROM 'baja'
    UNION ALL BY NAME
    FROM products ANTI JOIN last_edits USING (id_producto)
)
