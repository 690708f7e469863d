SELECT (slot // 24 + 1)::INTEGER AS dia_semana, (slot - slot // 24 * 24)::INTEGER AS hora,
       count(DISTINCT id_venta) AS ventas, coalesce(sum(revenue), 0)::DOUBLE AS ingresos,
       ingresos / nullif(ventas, 0) AS ticket_medio
FROM range(168) AS week (slot)
LEFT JOIN (FROM sales WHERE dated) ON slot = (isodow(momento) - 1) * 24 + hour(momento)
LEFT JOIN lines USING (id_venta)
GROUP BY slot
