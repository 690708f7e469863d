WITH days AS (
    SELECT mes, dia, sum(sum(profit)) OVER (PARTITION BY mes ORDER BY dia) AS so_far
    FROM pairs WHERE NOT fiado GROUP BY mes, dia
),
bills AS (SELECT mes, sum(amount) AS spent FROM expenses WHERE mes IS NOT NULL GROUP BY mes)
SELECT bills.mes, spent::DOUBLE AS gastos_totales, dia AS dia_equilibrio,
       so_far::DOUBLE AS ganancia_acumulada
FROM bills LEFT JOIN days ON days.mes = bills.mes AND so_far >= spent
QUALIFY row_number() OVER (PARTITION BY bills.mes ORDER BY dia) = 1
