WITH sold AS (
    SELECT id_producto, sum(units) AS units FROM lines WHERE NOT archivada GROUP BY id_producto
),
listed AS (
    SELECT id_producto, nombre, coalesce(stock_inicial, 0) AS opening,
           sum(coalesce(units, 0)) AS gone
    FROM typed_productos LEFT JOIN sold USING (id_producto)
    GROUP BY ALL
)
SELECT id_producto, nombre, opening::DOUBLE AS stock_inicial, gone::DOUBLE AS total_vendido,
       (opening - gone)::DOUBLE AS stock_actual
FROM listed
