WITH weeks AS (
    SELECT id_producto, (date_trunc('week', dia)::DATE - DATE '2024-01-01') / 7 AS t,
           sum(revenue)::DOUBLE / sum(units)::DOUBLE AS p, sum(units)::DOUBLE AS u
    FROM pairs
    WHERE dated AND id_producto IS NOT NULL AND units > 0 AND price > 0
    GROUP BY ALL
),
slopes AS (
    SELECT id_producto, count(*) AS semanas, corr(ln(p), t) ^ 2 AS r2,
           regr_slope(ln(u), ln(p)) - regr_slope(ln(u), t) * regr_slope(t, ln(p)) AS on_price,
           regr_slope(ln(u), t) - regr_slope(ln(u), ln(p)) * regr_slope(ln(p), t) AS on_time
    FROM weeks
    GROUP BY id_producto
    HAVING semanas >= 8 AND round(max(p) / min(p), 13) > 1.01 AND r2 < 0.99
)
SELECT id_producto, semanas,
       if(abs(on_price / (1 - r2)) < 1e-9, 0, on_price / (1 - r2)) AS elasticidad,
       if(abs(on_time / (1 - r2)) < 1e-9, 0, on_time / (1 - r2)) AS tendencia
FROM slopes
