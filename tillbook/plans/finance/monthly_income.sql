SELECT mes, coalesce(sum(revenue), 0)::DOUBLE AS ingresos,
       coalesce(sum(profit), 0)::DOUBLE AS ganancia_bruta
FROM sales LEFT JOIN lines USING (id_venta)
WHERE NOT fiado
GROUP BY mes
