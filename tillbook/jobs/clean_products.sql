SELECT id_producto, id_categoria, nombre,
       coalesce(COLUMNS('precio_|stock_'), 0)::DECIMAL(14, 4),
       (4 - list_count([precio_compra, precio_venta, stock_inicial, stock_minimo]))::INTEGER
           AS celdas_ilegibles
FROM products
