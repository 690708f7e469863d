WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY id_producto) AS baskets FROM basket_items
)
SELECT a.id_producto AS producto_a, b.id_producto AS producto_b, count(*) AS cestas,
       a.baskets AS cestas_a, b.baskets AS cestas_b, cestas / cestas_a AS confianza,
       cestas * (SELECT count(DISTINCT id_venta) FROM items) / (cestas_a * cestas_b) AS lift
FROM items AS a JOIN items AS b ON a.id_venta = b.id_venta AND a.id_producto < b.id_producto
GROUP BY producto_a, producto_b, cestas_a, cestas_b
HAVING cestas >= 3
