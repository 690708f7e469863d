WITH payments AS (
    SELECT id_gasto, fecha, monto,
           regexp_replace(lower(descripcion), '[\t-\r\x85\pZ]+', ' ', 'g') AS texto
    FROM expenses WHERE monto > 0
)
SELECT a.id_gasto AS id_gasto_a, b.id_gasto AS id_gasto_b,
       min(abs(a.fecha - b.fecha))::INTEGER AS dias, max(monto)::DOUBLE AS monto
FROM payments AS a JOIN payments AS b USING (texto, monto)
WHERE a.id_gasto < b.id_gasto AND abs(a.fecha - b.fecha) <= 3
GROUP BY 1, 2
