WITH stamped AS (
    SELECT *, coalesce(precio_compra_aplicado, list_cost) AS new_cost,
           coalesce(precio_venta_aplicado, list_price) AS new_price,
           (precio_compra_aplicado IS NULL AND list_cost IS NOT NULL)
           OR (precio_venta_aplicado IS NULL AND list_price IS NOT NULL) AS sellada
    FROM typed_detalle_ventas
    LEFT JOIN (
        SELECT id_producto, max(precio_compra) AS list_cost, max(precio_venta) AS list_price
        FROM products GROUP BY ALL
    ) USING (id_producto)
)
SELECT id_detalle, id_venta, id_producto, cantidad::DOUBLE AS cantidad,
       new_cost::DOUBLE AS precio_compra_aplicado, new_price::DOUBLE AS precio_venta_aplicado,
       round(stamped.cantidad * new_price, 2)::DOUBLE AS subtotal, sellada
FROM stamped
