WITH days AS (
    SELECT id_producto, dia, cost, price
    FROM pairs
    WHERE dated AND id_producto IS NOT NULL
      AND precio_compra_aplicado IS NOT NULL AND precio_venta_aplicado IS NOT NULL
    GROUP BY id_producto, dia, cost, price
    QUALIFY row_number() OVER (
        PARTITION BY id_producto, dia ORDER BY count(*) DESC, price DESC, cost DESC
    ) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY id_producto ORDER BY dia)
            - row_number() OVER (PARTITION BY id_producto, cost, price ORDER BY dia) AS island
    FROM days
)
SELECT id_producto, min(dia) AS desde,
       lead(min(dia)) OVER (PARTITION BY id_producto ORDER BY min(dia)) AS hasta,
       cost::DOUBLE AS precio_compra, price::DOUBLE AS precio_venta, count(*) AS dias_con_venta
FROM islands
GROUP BY id_producto, cost, price, island
