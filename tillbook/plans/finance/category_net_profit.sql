WITH earned AS (
    SELECT mes, id_categoria, sum(revenue) AS own_revenue, sum(profit) AS own_profit
    FROM pairs LEFT JOIN product_category USING (id_producto)
    WHERE NOT fiado
    GROUP BY ALL
)
SELECT mes, id_categoria, nombre_categoria, own_revenue::DOUBLE AS ingresos,
       own_profit::DOUBLE AS ganancia_bruta,
       if(revenue > 0, spent::DOUBLE * (ingresos / revenue::DOUBLE), 0) AS gastos_asignados,
       ganancia_bruta - gastos_asignados AS utilidad_neta
FROM earned JOIN month_totals USING (mes) LEFT JOIN category_name USING (id_categoria)
