SELECT mes, count(*) AS filas,
       sum(10 - list_count([
           mes, fecha_hora, metodo_pago, id_producto, nombre, cantidad::TEXT, precio_compra::TEXT,
           precio_venta::TEXT, subtotal::TEXT, ganancia_bruta::TEXT
       ]))::BIGINT AS celdas_vacias,
       coalesce(sum(length(nombre)), 0)::BIGINT AS caracteres_nombre,
       coalesce(sum(subtotal::DECIMAL(38, 2)), 0)::DOUBLE AS subtotal,
       coalesce(sum(ganancia_bruta::DECIMAL(38, 2)), 0)::DOUBLE AS ganancia_bruta
FROM {{sales_detail}}
GROUP BY mes
