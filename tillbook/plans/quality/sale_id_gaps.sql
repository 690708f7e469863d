WITH numbers AS (
    SELECT DISTINCT TRY_CAST(id_venta AS BIGINT) AS n FROM sales
    WHERE regexp_full_match(id_venta, '\d{1,18}')
),
gaps AS (
    SELECT n + 1 AS desde, lead(n) OVER (ORDER BY n) - 1 AS hasta FROM numbers
    QUALIFY hasta >= desde
),
used AS (
    SELECT TRY_CAST(id_venta AS BIGINT) AS n FROM lines
    WHERE regexp_full_match(id_venta, '\d{1,18}')
)
SELECT desde, hasta, hasta - desde + 1 AS faltantes, count(n) AS lineas_huerfanas
FROM gaps LEFT JOIN used ON n BETWEEN desde AND hasta
GROUP BY desde, hasta
