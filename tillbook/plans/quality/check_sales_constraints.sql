WITH raw_sales AS (FROM ventas UNION ALL BY NAME FROM ventas_historicas),
raw_lines AS (FROM detalle_ventas UNION ALL BY NAME FROM detalle_ventas_historicas),
filled_sales AS (
    SELECT coalesce(count_if(regexp_matches(COLUMNS(* EXCLUDE recibido), '[^\t-\r\x85\pZ]')), 0)
    FROM raw_sales
),
filled_lines AS (
    SELECT coalesce(count_if(regexp_matches(COLUMNS(* EXCLUDE recibido), '[^\t-\r\x85\pZ]')), 0)
    FROM raw_lines
),
checks AS (
    SELECT 'ventas' AS tabla, count(*) AS filas, unnest([
        ('id_venta', 'nulo', count(*) - count(id_venta)),
        ('fecha_hora', 'nulo', count(*) - (SELECT fecha_hora FROM filled_sales)),
        ('metodo_pago', 'nulo', count(*) - count(metodo_pago)),
        ('fecha_hora', 'tipo', (SELECT fecha_hora FROM filled_sales) - count(fecha_hora)),
        ('metodo_pago', 'longitud', count(*) FILTER (length(metodo_pago) > 20)),
        ('metodo_pago', 'enum', count(*) FILTER (
            metodo_pago NOT IN ('Efectivo', 'Tarjeta', 'QR') AND lower(metodo_pago) <> 'fiado')),
        ('id_venta', 'unico', count(id_venta) FILTER (copies > 1))
    ]) AS result
    FROM (SELECT *, count(*) OVER (PARTITION BY id_venta) AS copies FROM all_sales)
    UNION ALL
    SELECT 'detalle_ventas', count(*), unnest([
        ('id_detalle', 'nulo', count(*) - count(id_detalle)),
        ('id_venta', 'nulo', count(*) - count(id_venta)),
        ('id_producto', 'nulo', count(*) - count(id_producto)),
        ('cantidad', 'nulo', count(*) - (SELECT cantidad FROM filled_lines)),
        ('subtotal', 'nulo', count(*) - (SELECT subtotal FROM filled_lines)),
        ('precio_compra_aplicado', 'nulo',
         count(*) - (SELECT precio_compra_aplicado FROM filled_lines)),
        ('precio_venta_aplicado', 'nulo',
         count(*) - (SELECT precio_venta_aplicado FROM filled_lines)),
        ('cantidad', 'tipo', (SELECT cantidad FROM filled_lines) - count(cantidad)),
        ('subtotal', 'tipo', (SELECT subtotal FROM filled_lines) - count(subtotal)),
        ('precio_compra_aplicado', 'tipo',
         (SELECT precio_compra_aplicado FROM filled_lines) - count(precio_compra_aplicado)),
        ('precio_venta_aplicado', 'tipo',
         (SELECT precio_venta_aplicado FROM filled_lines) - count(precio_venta_aplicado)),
        ('cantidad', 'entero', count(*) FILTER (cantidad <> floor(cantidad))),
        ('id_producto', 'longitud', count(*) FILTER (length(id_producto) > 50)),
        ('id_detalle', 'unico', count(id_detalle) FILTER (copies > 1))
    ])
    FROM (SELECT *, count(*) OVER (PARTITION BY id_detalle) AS copies FROM all_lines)
)
SELECT tabla, result[1] AS columna, result[2] AS regla, result[3]::BIGINT AS violaciones, filas
FROM checks
