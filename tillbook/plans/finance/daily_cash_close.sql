WITH days AS (
    SELECT dia, count(DISTINCT id_venta) AS ventas,
           coalesce(sum(revenue) FILTER (metodo = 'efectivo'), 0) AS efectivo,
           coalesce(sum(revenue) FILTER (metodo = 'tarjeta'), 0) AS tarjeta,
           coalesce(sum(revenue) FILTER (metodo = 'qr'), 0) AS qr,
           coalesce(sum(revenue) FILTER (metodo = 'fiado'), 0) AS fiado,
           coalesce(sum(revenue) FILTER (metodo NOT IN ('efectivo', 'tarjeta', 'qr', 'fiado')), 0)
               AS otros,
           coalesce(sum(amount), 0) AS gastos,
           efectivo - gastos AS caja
    FROM (
        SELECT dia, id_venta, metodo, revenue FROM pairs
        UNION ALL BY NAME
        SELECT fecha AS dia, amount FROM expenses WHERE fecha IS NOT NULL
    )
    GROUP BY dia
)
SELECT dia, ventas, COLUMNS(* EXCLUDE (dia, ventas))::DOUBLE,
       sum(caja) OVER (ORDER BY dia)::DOUBLE AS caja_acumulada
FROM days
