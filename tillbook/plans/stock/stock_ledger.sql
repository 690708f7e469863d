WITH moves AS (
    SELECT id_producto, recibido, sum(units) AS moved,
           base - sum(sum(units)) OVER (PARTITION BY id_producto ORDER BY recibido) AS remaining
    FROM lines
    JOIN (SELECT id_producto, min(base) AS base FROM stock GROUP BY ALL) USING (id_producto)
    WHERE NOT archivada
    GROUP BY id_producto, recibido, base
)
SELECT id_producto, recibido, moved::DOUBLE AS unidades, remaining::DOUBLE AS stock_despues,
       remaining < 0 AND remaining + moved >= 0 AS quiebre
FROM moves
