SELECT mes, round(revenue, 2)::DOUBLE AS ingresos_totales,
       round(profit, 2)::DOUBLE AS ganancia_bruta,
       round(spent, 2)::DOUBLE AS gastos_totales, net::DOUBLE AS utilidad_neta_real,
       if(revenue > 0, round((profit::DOUBLE / revenue::DOUBLE)::DECIMAL(38, 14), 4), 0)::DOUBLE
           AS margen_porcentaje
FROM month_totals
ORDER BY mes DESC NULLS LAST
