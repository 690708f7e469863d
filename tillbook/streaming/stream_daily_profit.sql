SELECT dia, coalesce(sum(revenue), 0)::DOUBLE AS ingresos,
       coalesce(sum(profit), 0)::DOUBLE AS ganancia_bruta,
       coalesce(sum(amount), 0)::DOUBLE AS gastos,
       (coalesce(sum(profit), 0) - coalesce(sum(amount), 0))::DOUBLE AS utilidad_neta
FROM (
    SELECT dia, revenue, profit FROM sales JOIN lines USING (id_venta, archivada)
    WHERE NOT fiado AND NOT archivada
    UNION ALL BY NAME
    SELECT fecha AS dia, amount FROM expenses
)
GROUP BY dia
