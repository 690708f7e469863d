WITH booked AS (
    SELECT regexp_replace(
               regexp_replace(lower(descripcion), '[\t-\r\x85\pZ]+', ' ', 'g'),
               ' (enero|febrero|marzo|abril|mayo|junio|julio|agosto|septiembre|octubre|noviembre'
                   || '|diciembre)$',
               ''
           ) AS concepto,
           mes, sum(amount) AS amount, bool_or(lower(tipo_gasto) = 'fijo') AS fixed
    FROM expenses
    WHERE fecha IS NOT NULL AND descripcion IS NOT NULL
    GROUP BY concepto, mes
),
due AS (
    SELECT concepto,
           strftime(unnest(generate_series(since, DATE '2024-07-01', INTERVAL 1 MONTH)), '%Y-%m')
               AS mes
    FROM (
        SELECT concepto, (min(mes) || '-01')::DATE AS since
        FROM booked GROUP BY concepto HAVING count(*) FILTER (fixed) >= 6
    )
)
SELECT due.concepto, due.mes, booked.mes AS ultimo_mes, amount::DOUBLE AS monto_esperado
FROM due ASOF JOIN booked ON due.concepto = booked.concepto AND due.mes >= booked.mes
WHERE due.mes <> booked.mes
