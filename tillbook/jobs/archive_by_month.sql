SELECT tabla, strftime(recibido - INTERVAL '9 hours 1 microsecond', '%Y-%m') AS mes,
       sum(copies)::BIGINT AS filas, count(*) AS filas_distintas,
       min(recibido) AS primero, max(recibido) AS ultimo
FROM (
    SELECT 'ventas_historicas' AS tabla, *, count(*) AS copies FROM ventas_historicas GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'detalle_ventas_historicas' AS tabla, *, count(*) AS copies
    FROM detalle_ventas_historicas GROUP BY ALL
)
GROUP BY ALL
