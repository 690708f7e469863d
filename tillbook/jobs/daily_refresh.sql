SELECT tabla, filas, coalesce(total, 0)::DOUBLE AS total_control
FROM (
    SELECT 'bi_ventas_modeladas' AS tabla, count(*) AS filas, sum(subtotal::DECIMAL(38, 2)) AS total
    FROM {{sales_detail}}
    UNION ALL
    SELECT 'bi_finanzas_resumen', count(*), sum(utilidad_neta_real::DECIMAL(38, 2))
    FROM {{monthly_finance}}
)
UNION ALL
SELECT 'bi_inventario', count(*), coalesce(sum(on_hand), 0)::DOUBLE FROM stock
UNION ALL
SELECT 'bi_deudores_analytics', count(DISTINCT cliente), coalesce(sum(revenue), 0)::DOUBLE
FROM sales LEFT JOIN lines USING (id_venta)
WHERE fiado
