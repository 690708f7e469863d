WITH first_load AS (
    SELECT mes, round(coalesce(sum(profit), 0) - coalesce(sum(amount), 0), 2) AS net
    FROM (
        SELECT mes, profit, sales.recibido
        FROM sales
        LEFT JOIN (FROM lines WHERE recibido <= TIMESTAMP '2024-07-01 09:00:00') USING (id_venta)
        WHERE NOT fiado
        UNION ALL BY NAME
        SELECT mes, amount, recibido FROM expenses
    )
    WHERE recibido <= TIMESTAMP '2024-07-01 09:00:00'
    GROUP BY mes
)
SELECT finance.*, net::DOUBLE AS utilidad_anterior
FROM {{monthly_finance}} AS finance
LEFT JOIN first_load ON finance.mes IS NOT DISTINCT FROM first_load.mes
