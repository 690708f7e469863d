WITH valued AS (
    SELECT mes, id_categoria, vendido::DECIMAL(24, 4) * cost AS sold,
           (greatest(stock_anterior, 0) + greatest(stock_cierre, 0))::DECIMAL(24, 4) * cost AS held
    FROM {{snapshot_rollforward}}
    JOIN product_category USING (id_producto)
    JOIN (SELECT id_producto, max(coalesce(precio_compra, 0)) AS cost FROM products GROUP BY ALL)
        USING (id_producto)
)
SELECT mes, id_categoria, sum(sold)::DOUBLE AS costo_vendido,
       sum(held)::DOUBLE / 2 AS inventario_medio,
       if(inventario_medio > 0, costo_vendido / inventario_medio, NULL) AS rotacion
FROM valued
GROUP BY mes, id_categoria
