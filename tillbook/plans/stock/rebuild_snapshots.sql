WITH closes AS (
    SELECT id_producto, min(coalesce(stock_inicial, 0)) AS opening,
           unnest(generate_series(
               TIMESTAMP '2023-01-01 09:00:00', TIMESTAMP '2024-06-01 09:00:00', INTERVAL 1 MONTH
           )) AS opened
    FROM products
    GROUP BY id_producto
)
SELECT c.id_producto, strftime(opened, '%Y-%m') AS mes,
       (opening - coalesce(sum(units), 0))::DOUBLE AS stock_cierre
FROM closes AS c
LEFT JOIN (FROM lines WHERE archivada) AS l
    ON l.id_producto = c.id_producto AND recibido <= opened + INTERVAL 1 MONTH
GROUP BY c.id_producto, opened, opening
