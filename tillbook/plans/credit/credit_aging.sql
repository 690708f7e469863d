SELECT cliente,
       coalesce(sum(revenue) FILTER (age <= 30), 0)::DOUBLE AS hasta_30,
       coalesce(sum(revenue) FILTER (age BETWEEN 31 AND 60), 0)::DOUBLE AS de_31_a_60,
       coalesce(sum(revenue) FILTER (age BETWEEN 61 AND 90), 0)::DOUBLE AS de_61_a_90,
       coalesce(sum(revenue) FILTER (age > 90), 0)::DOUBLE AS mas_de_90,
       sum(revenue)::DOUBLE AS total, max(dia) AS ultima_compra
FROM (SELECT *, $run_time::DATE - dia AS age FROM pairs WHERE fiado)
GROUP BY cliente
