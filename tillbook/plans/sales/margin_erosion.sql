WITH ranges AS (
    SELECT id_producto, desde, dias_con_venta, precio_compra AS cost, precio_venta AS price,
           row_number() OVER (PARTITION BY id_producto ORDER BY desde)
           - row_number() OVER (PARTITION BY id_producto, cost ORDER BY desde) AS island
    FROM {{price_history}}
),
prices AS (
    SELECT id_producto, cost, island, price, sum(dias_con_venta) AS days, max(desde) AS since
    FROM ranges
    GROUP BY ALL
),
costs AS (
    SELECT id_producto, cost, first(price ORDER BY days DESC, since DESC) AS usual,
           arg_max(price, since) AS latest,
           row_number() OVER (PARTITION BY id_producto ORDER BY max(since) DESC) AS age
    FROM prices
    GROUP BY id_producto, cost, island
)
SELECT id_producto, earlier.cost AS costo_anterior, earlier.usual AS precio_anterior,
       present.cost AS precio_compra, greatest(present.usual, present.latest) AS precio_venta,
       round((precio_anterior * precio_compra / nullif(costo_anterior, 0))::DECIMAL(38, 9), 2)
           ::DOUBLE AS precio_sugerido
FROM costs AS present JOIN costs AS earlier USING (id_producto)
WHERE present.age = 1 AND earlier.age = 2 AND earlier.cost > 0 AND present.cost > earlier.cost
  AND precio_sugerido > precio_venta
