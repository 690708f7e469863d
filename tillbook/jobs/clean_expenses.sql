SELECT id_gasto, fecha, tipo_gasto, descripcion, amount::DECIMAL(14, 4) AS monto, recibido,
       (fecha IS NULL)::INTEGER + (expenses.monto IS NULL)::INTEGER AS celdas_ilegibles
FROM expenses
