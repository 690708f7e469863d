SELECT id_producto, nombre, stock_actual, stock_minimo, estado_inventario,
       if(stock_actual < 0, 'rojo', 'amarillo') AS color
FROM {{inventory_status}}
WHERE estado_inventario <> 'OK'
