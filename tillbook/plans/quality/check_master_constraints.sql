WITH filled_products AS (
    SELECT coalesce(count_if(regexp_matches(COLUMNS(*), '[^\t-\r\x85\pZ]')), 0) FROM productos
),
filled_expenses AS (
    SELECT coalesce(count_if(regexp_matches(COLUMNS(* EXCLUDE recibido), '[^\t-\r\x85\pZ]')), 0)
    FROM gastos
),
checks AS (
    SELECT 'categorias' AS tabla, count(*) AS filas, unnest([
        ('id_categoria', 'nulo', count(*) - count(id_categoria)),
        ('nombre_categoria', 'nulo', count(*) - count(nombre_categoria)),
        ('nombre_categoria', 'longitud', count(*) FILTER (length(nombre_categoria) > 50)),
        ('id_categoria', 'unico', count(id_categoria) FILTER (copies > 1))
    ]) AS result
    FROM (SELECT *, count(*) OVER (PARTITION BY id_categoria) AS copies FROM typed_categorias)
    UNION ALL
    SELECT 'productos', count(*), unnest([
        ('id_producto', 'nulo', count(*) - count(id_producto)),
        ('nombre', 'nulo', count(*) - count(nombre)),
        ('precio_compra', 'nulo', count(*) - (SELECT precio_compra FROM filled_products)),
        ('precio_venta', 'nulo', count(*) - (SELECT precio_venta FROM filled_products)),
        ('precio_compra', 'tipo',
         (SELECT precio_compra FROM filled_products) - count(precio_compra)),
        ('precio_venta', 'tipo', (SELECT precio_venta FROM filled_products) - count(precio_venta)),
        ('stock_inicial', 'tipo',
         (SELECT stock_inicial FROM filled_products) - count(stock_inicial)),
        ('stock_minimo', 'tipo', (SELECT stock_minimo FROM filled_products) - count(stock_minimo)),
        ('id_producto', 'longitud', count(*) FILTER (length(id_producto) > 50)),
        ('nombre', 'longitud', count(*) FILTER (length(nombre) > 100)),
        ('id_producto', 'unico', count(id_producto) FILTER (copies > 1))
    ])
    FROM (SELECT *, count(*) OVER (PARTITION BY id_producto) AS copies FROM typed_productos)
    UNION ALL
    SELECT 'gastos', count(*), unnest([
        ('id_gasto', 'nulo', count(*) - count(id_gasto)),
        ('fecha', 'nulo', count(*) - (SELECT fecha FROM filled_expenses)),
        ('tipo_gasto', 'nulo', count(*) - count(tipo_gasto)),
        ('descripcion', 'nulo', count(*) - count(descripcion)),
        ('monto', 'nulo', count(*) - (SELECT monto FROM filled_expenses)),
        ('fecha', 'tipo', (SELECT fecha FROM filled_expenses) - count(fecha)),
        ('monto', 'tipo', (SELECT monto FROM filled_expenses) - count(monto)),
        ('tipo_gasto', 'longitud', count(*) FILTER (length(tipo_gasto) > 20)),
        ('descripcion', 'longitud', count(*) FILTER (length(descripcion) > 150)),
        ('tipo_gasto', 'enum', count(*) FILTER (tipo_gasto NOT IN ('Fijo', 'Variable'))),
        ('id_gasto', 'unico', count(id_gasto) FILTER (copies > 1))
    ])
    FROM (SELECT *, count(*) OVER (PARTITION BY id_gasto) AS copies FROM typed_gastos)
)
SELECT tabla, result[1] AS columna, result[2] AS regla, result[3]::BIGINT AS violaciones, filas
FROM checks
