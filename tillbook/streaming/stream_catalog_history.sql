SELECT id_cambio, id_producto, nombre, precio_compra::DOUBLE AS precio_compra,
       precio_venta::DOUBLE AS precio_venta, editado AS desde,
       lead(editado) OVER (PARTITION BY id_producto ORDER BY editado, id_cambio) AS hasta
FROM (SELECT DISTINCT * FROM typed_cambios_productos WHERE id_producto IS NOT NULL)
QUALIFY accion IS DISTINCT FROM 'baja'
