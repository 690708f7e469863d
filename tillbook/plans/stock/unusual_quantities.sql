-- Quantities are whole ten-thousandths here, whose medians doubles hold exactly.
WITH centred AS (
    SELECT id_detalle, id_producto, (units * 10000)::BIGINT AS q,
           median((units * 10000)::BIGINT) OVER (PARTITION BY id_producto) AS centre
    FROM lines
    WHERE id_producto IS NOT NULL AND units > 0
    QUALIFY count(*) OVER (PARTITION BY id_producto) >= 10
),
measured AS (
    SELECT *, median(abs(q - centre)) OVER (PARTITION BY id_producto) AS spread FROM centred
)
SELECT id_detalle, id_producto, q / 10000 AS cantidad, centre / 10000 AS mediana,
       spread / 10000 AS desviacion
FROM measured
WHERE q - centre > 10 * greatest(spread, 10000)
