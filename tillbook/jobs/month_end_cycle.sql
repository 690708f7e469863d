WITH opened AS (
    SELECT id_producto, nombre, minimum,
           coalesce(closing, stock_inicial, 0) AS opening, coalesce(later, 0) AS since
    FROM stock
    LEFT JOIN (
        SELECT id_producto, min(stock_cierre)::DECIMAL(38, 4) AS closing
        FROM {{close_month}} GROUP BY ALL
    ) USING (id_producto)
    LEFT JOIN (
        SELECT id_producto, sum(units) AS later FROM lines
        WHERE NOT archivada AND (recibido > TIMESTAMP '2024-08-01 09:00:00' OR EXISTS (
            FROM typed_snapshots_inventario AS s WHERE mes = '2024-07' AND s.id_producto IS NOT NULL
        ))
        GROUP BY ALL
    ) USING (id_producto)
)
SELECT id_producto, nombre, opening::DOUBLE AS stock_inicial, minimum::DOUBLE AS stock_minimo,
       since::DOUBLE AS total_vendido, (opening - since)::DOUBLE AS stock_actual,
       if(opening < since, 'REVISAR: Stock Negativo',
          if(opening - since > minimum, 'OK', 'ALERTA: Stock Bajo')) AS estado_inventario
FROM opened
