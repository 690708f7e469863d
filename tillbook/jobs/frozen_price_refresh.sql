WITH stamped AS (
    SELECT id_venta, lines.id_producto, units,
           coalesce(precio_compra_aplicado, listed.cost, edited.cost, 0) AS cost,
           coalesce(precio_venta_aplicado, listed.price, edited.price, 0) AS price
    FROM lines
    LEFT JOIN (
        SELECT id_producto, max(precio_compra) AS cost, max(precio_venta) AS price
        FROM products GROUP BY ALL
    ) AS listed ON listed.id_producto = lines.id_producto AND NOT archivada
    LEFT JOIN (
        SELECT id_producto, max(precio_compra)::DECIMAL(19, 4) AS cost,
               max(precio_venta)::DECIMAL(19, 4) AS price
        FROM {{catalog_upsert}} GROUP BY ALL
    ) AS edited ON edited.id_producto = lines.id_producto AND NOT archivada
),
amounts AS (
    SELECT mes, true AS in_finance, units * price AS revenue, units * price - units * cost AS profit
    FROM sales LEFT JOIN stamped USING (id_venta) WHERE NOT fiado
    UNION ALL BY NAME
    SELECT mes, true AS in_finance, amount FROM expenses
    UNION ALL BY NAME
    SELECT mes, round(units * price, 2) AS subtotal
    FROM sales JOIN stamped USING (id_venta) LEFT JOIN {{catalog_upsert}} USING (id_producto)
    UNION ALL BY NAME
    SELECT mes, utilidad_neta_real AS unstamped FROM {{monthly_finance}}
)
SELECT mes, round(coalesce(sum(revenue), 0), 2)::DOUBLE AS ingresos_totales,
       round(coalesce(sum(profit), 0), 2)::DOUBLE AS ganancia_bruta,
       round(coalesce(sum(profit), 0) - coalesce(sum(amount), 0), 2)::DOUBLE AS utilidad_neta_real,
       coalesce(sum(subtotal), 0)::DOUBLE AS subtotal_detalle, max(unstamped) AS utilidad_sin_sellar
FROM amounts
GROUP BY mes
HAVING bool_or(in_finance)
