SELECT id_producto, computed::DOUBLE AS stock_sistema, counted::DOUBLE AS stock_fisico,
       (counted - computed)::DOUBLE AS diferencia,
       CASE WHEN computed IS NULL THEN 'sin_catalogo' WHEN counted IS NULL THEN 'sin_conteo'
            WHEN counted < computed THEN 'faltante' WHEN counted > computed THEN 'sobrante'
            ELSE 'cuadra' END AS estado
FROM (SELECT id_producto, min(on_hand) AS computed FROM stock GROUP BY ALL)
FULL JOIN (SELECT id_producto, sum(stock_fisico) AS counted FROM typed_conteo_fisico GROUP BY ALL)
    USING (id_producto)
WHERE id_producto IS NOT NULL
