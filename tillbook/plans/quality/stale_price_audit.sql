WITH timed AS (
    SELECT *, row_number() OVER () AS line
    FROM lines
    JOIN (SELECT id_venta, min(momento) AS fecha_hora FROM sales WHERE dated GROUP BY ALL)
        USING (id_venta)
    WHERE NOT archivada
),
priced AS (
    SELECT timed.*, id_cambio,
           CASE WHEN id_cambio IS NULL THEN listed
                WHEN accion IS DISTINCT FROM 'baja' THEN precio_venta END AS due
    FROM timed
    LEFT JOIN (SELECT id_producto, max(precio_venta) AS listed FROM products GROUP BY ALL)
        USING (id_producto)
    LEFT JOIN typed_cambios_productos AS e
        ON e.id_producto = timed.id_producto AND editado <= fecha_hora
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY editado DESC, id_cambio DESC) = 1
)
SELECT id_detalle, id_producto, fecha_hora, id_cambio, price::DOUBLE AS precio_venta_aplicado,
       due::DOUBLE AS precio_vigente, (revenue - units * due)::DOUBLE AS diferencia
FROM priced
WHERE priced.precio_venta_aplicado <> due
