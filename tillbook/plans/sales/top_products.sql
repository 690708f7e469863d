SELECT mes, id_categoria,
       row_number() OVER (
           PARTITION BY mes, id_categoria ORDER BY sum(profit) DESC, id_producto
       )::INTEGER AS puesto,
       id_producto, sum(units)::DOUBLE AS unidades, sum(profit)::DOUBLE AS ganancia_bruta
FROM pairs LEFT JOIN product_category USING (id_producto)
WHERE id_producto IS NOT NULL
GROUP BY mes, id_categoria, id_producto
QUALIFY puesto <= 10
