all_sales AS (
    SELECT *, false AS archivada FROM typed_ventas
    UNION ALL BY NAME
    SELECT *, true AS archivada FROM typed_ventas_historicas
),
sales AS (
    SELECT id_venta, cliente_nota, recibido, archivada,
           fecha_hora IS NOT NULL AS dated,
           coalesce(fecha_hora, $run_time) AS momento,
           momento::DATE AS dia,
           strftime(momento, '%Y-%m') AS mes,
           coalesce(metodo_pago, 'No Definido') AS pago,
           lower(pago) AS metodo,
           metodo = 'fiado' AS fiado,
           coalesce(cliente_nota, 'Sin Nombre') AS cliente
    FROM all_sales
    WHERE id_venta IS NOT NULL
),
all_lines AS (
    SELECT *, false AS archivada FROM typed_detalle_ventas
    UNION ALL BY NAME
    SELECT *, true AS archivada FROM typed_detalle_ventas_historicas
),
lines AS (
    SELECT *,
           coalesce(cantidad, 0) AS units,
           coalesce(precio_compra_aplicado, 0) AS cost,
           coalesce(precio_venta_aplicado, 0) AS price,
           units * price AS revenue,
           units * price - units * cost AS profit
    FROM all_lines
),
pairs AS (
    SELECT sales.*, lines.* EXCLUDE (id_venta, recibido, archivada)
    FROM sales JOIN lines USING (id_venta)
),
expenses AS (
    SELECT *, coalesce(monto, 0) AS amount, strftime(fecha, '%Y-%m') AS mes FROM typed_gastos
),
products AS (FROM typed_productos WHERE id_producto IS NOT NULL),
product_category AS (
    SELECT id_producto, min(id_categoria) AS id_categoria FROM products GROUP BY ALL
),
category_name AS (
    SELECT id_categoria, min(nombre_categoria) AS nombre_categoria
    FROM typed_categorias GROUP BY ALL
),
last_snapshot AS (
    SELECT id_producto, min(stock_cierre) AS stock_cierre
    FROM (
        FROM typed_snapshots_inventario
        QUALIFY rank() OVER (PARTITION BY id_producto ORDER BY mes DESC NULLS LAST) = 1
    )
    GROUP BY ALL
),
stock AS (
    SELECT products.*,
           coalesce(stock_minimo, 0) AS minimum,
           coalesce(stock_cierre, stock_inicial, 0) AS base,
           coalesce(current_units, 0) AS sold,
           base - sold AS on_hand
    FROM products
    LEFT JOIN last_snapshot USING (id_producto)
    LEFT JOIN (
        SELECT id_producto, sum(units) AS current_units FROM lines WHERE NOT archivada GROUP BY ALL
    ) USING (id_producto)
),
month_totals AS (
    SELECT mes,
           coalesce(sum(revenue), 0) AS revenue,
           coalesce(sum(profit), 0) AS profit,
           coalesce(sum(amount), 0) AS spent,
           round(coalesce(sum(profit), 0) - coalesce(sum(amount), 0), 2) AS net
    FROM (
        SELECT mes, revenue, profit FROM sales LEFT JOIN lines USING (id_venta) WHERE NOT fiado
        UNION ALL BY NAME
        SELECT mes, amount FROM expenses
    )
    GROUP BY mes
),
basket_items AS (
    SELECT DISTINCT id_venta, id_producto FROM lines
    WHERE id_venta IS NOT NULL AND id_producto IS NOT NULL
)
