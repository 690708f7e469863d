WITH visits AS (
    SELECT *, min(dia) OVER (PARTITION BY cliente) AS first_day,
           min(mes) OVER (PARTITION BY cliente) AS cohorte
    FROM sales WHERE fiado AND dated AND cliente_nota IS NOT NULL
),
sizes AS (SELECT cohorte, count(DISTINCT cliente) AS size FROM visits GROUP BY cohorte)
SELECT cohorte, date_diff('month', first_day, dia)::INTEGER AS meses,
       count(DISTINCT cliente) AS clientes, clientes / size AS retencion,
       coalesce(sum(revenue), 0)::DOUBLE AS importe
FROM visits JOIN sizes USING (cohorte) LEFT JOIN lines USING (id_venta)
GROUP BY cohorte, meses, size
