WITH months AS (
    SELECT mes, net, (mes || '-01')::DATE AS day FROM month_totals WHERE mes IS NOT NULL
)
SELECT m.mes, m.net::DOUBLE AS utilidad_neta_real,
       (m.net - month_ago.net)::DOUBLE AS cambio_mensual,
       (m.net - year_ago.net)::DOUBLE AS cambio_anual,
       sum(m.net) OVER (PARTITION BY year(m.day) ORDER BY m.day)::DOUBLE AS acumulado_anual
FROM months AS m
LEFT JOIN months AS month_ago ON month_ago.day = m.day - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago ON year_ago.day = m.day - INTERVAL 1 YEAR
