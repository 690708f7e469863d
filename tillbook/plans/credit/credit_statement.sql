WITH entries AS (
    SELECT cliente, momento, dia, id_venta, coalesce(sum(revenue), 0) AS granted
    FROM sales LEFT JOIN lines USING (id_venta)
    WHERE fiado
    GROUP BY ALL
)
SELECT cliente, row_number() OVER account AS numero, momento AS fecha_hora, id_venta,
       granted::DOUBLE AS importe, (sum(granted) OVER account)::DOUBLE AS acumulado,
       (dia - lag(dia) OVER account)::INTEGER AS dias_desde_anterior
FROM entries
WINDOW account AS (PARTITION BY cliente ORDER BY momento, id_venta)
