SELECT mes, strftime(momento, '%Y-%m-%d %H:%M:%S') AS fecha_hora, pago AS metodo_pago,
       lines.id_producto, nombre, units::DOUBLE AS cantidad,
       round(cost, 2)::DOUBLE AS precio_compra, round(price, 2)::DOUBLE AS precio_venta,
       round(revenue, 2)::DOUBLE AS subtotal, round(profit, 2)::DOUBLE AS ganancia_bruta
FROM sales
LEFT JOIN lines USING (id_venta)
LEFT JOIN products ON products.id_producto = lines.id_producto
