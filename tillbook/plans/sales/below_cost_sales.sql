SELECT mes, id_producto,
       count(*) FILTER (price < cost) AS lineas_bajo_costo,
       coalesce(sum(-profit) FILTER (price < cost), 0)::DOUBLE AS perdida,
       count(*) FILTER (cost = 0) AS lineas_sin_costo,
       coalesce(sum(revenue) FILTER (cost = 0), 0)::DOUBLE AS ingreso_sin_costo
FROM pairs
WHERE id_producto IS NOT NULL AND units > 0 AND price > 0
GROUP BY mes, id_producto
HAVING lineas_bajo_costo + lineas_sin_costo > 0
