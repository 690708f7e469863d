SELECT mes, sum(amount)::DOUBLE AS gastos FROM expenses GROUP BY mes
