WITH children AS (
    SELECT *, if(archivada, 'detalle_ventas_historicas', 'detalle_ventas') AS tabla
    FROM lines WHERE id_detalle IS NOT NULL
)
SELECT 'linea_sin_venta' AS relacion, tabla, id_detalle AS id_hijo, id_venta AS clave
FROM children ANTI JOIN sales USING (id_venta)
UNION ALL
SELECT 'linea_sin_producto', tabla, id_detalle, id_producto
FROM children ANTI JOIN products USING (id_producto)
UNION ALL
SELECT 'producto_sin_categoria', 'productos', id_producto, id_categoria
FROM products ANTI JOIN typed_categorias USING (id_categoria)
