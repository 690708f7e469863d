SELECT id_producto, nombre, base::DOUBLE AS stock_inicial, minimum::DOUBLE AS stock_minimo,
       sold::DOUBLE AS total_vendido, on_hand::DOUBLE AS stock_actual,
       if(on_hand < 0, 'REVISAR: Stock Negativo', if(on_hand > minimum, 'OK', 'ALERTA: Stock Bajo'))
           AS estado_inventario
FROM stock
