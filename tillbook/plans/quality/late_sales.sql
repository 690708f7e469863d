WITH first_arrivals AS (
    SELECT *, dia + TIME '22:05:00' AS run_that_day, epoch_us(recibido) - epoch_us(momento) AS delay
    FROM sales
    WHERE dated
    QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY recibido, momento) = 1
)
SELECT mes, count(*) AS ventas,
       count(*) FILTER (recibido > run_that_day + to_days((momento > run_that_day)::INTEGER))
           AS tras_corrida,
       count(*) FILTER (recibido > (last_day(dia) + 1) + TIME '09:00:00') AS tras_cierre,
       sum(delay) / 1000000 / count(*) AS retraso_medio, max(delay) / 1000000 AS retraso_maximo
FROM first_arrivals
GROUP BY mes
