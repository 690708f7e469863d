WITH sold AS (
    SELECT date_trunc('month', dia)::DATE AS day, coalesce(id_producto, '') AS product,
           sum(units) AS q, sum(revenue) AS r, sum(units * cost) AS c
    FROM pairs GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(q0 > 0 AND q1 > 0, false) AS comparable,
           coalesce(r1 - c1, 0) - coalesce(r0 - c0, 0) AS change
    FROM (SELECT day, product, q AS q1, r AS r1, c AS c1 FROM sold)
    FULL JOIN (
        SELECT (day + INTERVAL 1 MONTH)::DATE AS day, product, q AS q0, r AS r0, c AS c0 FROM sold
    ) USING (day, product)
),
effects AS (
    SELECT strftime(day, '%Y-%m') AS mes,
           sum(r1 - q1::DOUBLE * r0 / q0) FILTER (comparable) AS efecto_precio,
           sum(q1::DOUBLE * c0 / q0 - c1) FILTER (comparable) AS efecto_costo,
           sum((q1 - q0)::DOUBLE * (r0 - c0) / q0) FILTER (comparable) AS efecto_volumen,
           sum(change) FILTER (NOT comparable)::DOUBLE AS efecto_surtido,
           sum(change)::DOUBLE AS cambio_ganancia
    FROM compared
    GROUP BY day
    HAVING count(q0) > 0 AND count(q1) > 0
)
SELECT mes, CASE WHEN abs(COLUMNS(* EXCLUDE mes)) >= 1e-6 THEN COLUMNS(* EXCLUDE mes) ELSE 0 END
FROM effects
