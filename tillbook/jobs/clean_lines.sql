SELECT id_detalle, id_venta, id_producto, units::DECIMAL(14, 4) AS cantidad,
       cost::DECIMAL(14, 4) AS precio_compra_aplicado,
       price::DECIMAL(14, 4) AS precio_venta_aplicado,
       (3 - list_count([l.cantidad, l.precio_compra_aplicado, l.precio_venta_aplicado]))::INTEGER
           AS celdas_ilegibles,
       archivada, recibido
FROM lines AS l
WHERE coalesce(id_detalle, id_venta, id_producto) IS NOT NULL
