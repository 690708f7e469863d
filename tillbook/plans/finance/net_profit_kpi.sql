SELECT 'todo' AS alcance, coalesce(sum(net), 0)::DOUBLE AS utilidad_neta_real,
       count(*) FILTER (net < 0) AS meses_con_perdida
FROM month_totals
UNION ALL
SELECT 'rango', coalesce(sum(net), 0)::DOUBLE, count(*) FILTER (net < 0)
FROM month_totals
WHERE mes BETWEEN '2024-01' AND '2024-07'
