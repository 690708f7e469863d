SELECT e.mes,
       CASE lower(tipo_gasto) WHEN 'fijo' THEN 'Fijo' WHEN 'variable' THEN 'Variable'
                              ELSE 'Otro' END AS tipo,
       count(*) AS pagos, sum(amount)::DOUBLE AS monto,
       if(spent > 0, sum(amount)::DOUBLE / spent::DOUBLE, NULL) AS parte_del_gasto,
       if(profit > 0, sum(amount)::DOUBLE / profit::DOUBLE, NULL) AS parte_de_ganancia
FROM expenses AS e JOIN month_totals AS m ON e.mes IS NOT DISTINCT FROM m.mes
GROUP BY e.mes, tipo, spent, profit
