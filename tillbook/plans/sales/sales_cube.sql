SELECT grouping(mes, id_categoria, metodo)::INTEGER AS nivel, mes, id_categoria, metodo,
       count(DISTINCT id_venta) AS ventas, sum(units)::DOUBLE AS unidades,
       sum(revenue)::DOUBLE AS ingresos, sum(profit)::DOUBLE AS ganancia_bruta
FROM pairs LEFT JOIN product_category USING (id_producto)
GROUP BY CUBE (mes, id_categoria, metodo)
HAVING count(*) > 0
