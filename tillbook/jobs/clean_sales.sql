SELECT id_venta, momento AS fecha_hora, mes, pago AS metodo_pago, cliente AS cliente_nota,
       NOT dated AS fecha_imputada, archivada, recibido
FROM sales
