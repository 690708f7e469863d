WITH sold AS (FROM pairs WHERE dated AND units > 0 AND dia <= $run_time::DATE),
habits AS (
    SELECT id_producto, count(DISTINCT dia) AS selling_days, min(dia) AS first_sale,
           max(dia) AS last_sale, sum(units)::DOUBLE / (last_sale - first_sale + 1) AS daily
    FROM sold
    GROUP BY id_producto
),
pauses AS (
    SELECT id_producto, dia + 1 AS desde,
           coalesce(lead(dia) OVER (PARTITION BY id_producto ORDER BY dia) - 1, $run_time::DATE)
               AS hasta
    FROM sold
    GROUP BY id_producto, dia
)
SELECT pauses.*, (hasta - desde + 1)::INTEGER AS dias, daily * dias AS unidades_perdidas,
       desde > last_sale AS en_curso
FROM pauses JOIN habits USING (id_producto)
WHERE selling_days * (1 - selling_days / (greatest(last_sale, hasta) - first_sale + 1)) ^ dias
      < 0.05
