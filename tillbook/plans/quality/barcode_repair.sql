WITH unknown AS (
    SELECT id_producto AS codigo, count(*) AS lineas
    FROM lines ANTI JOIN products USING (id_producto)
    WHERE id_producto IS NOT NULL
    GROUP BY ALL
),
-- DuckDB measures edits in bytes, which are code points as long as the codes are ASCII.
compared AS (
    SELECT codigo, lineas,
           (SELECT list(DISTINCT id_producto) FROM products
            WHERE ltrim(id_producto, '0') = ltrim(codigo, '0')) AS by_zeros,
           (SELECT list(DISTINCT id_producto) FROM products
            WHERE levenshtein(id_producto, codigo) = 1) AS by_slip
    FROM unknown
)
SELECT codigo, lineas,
       CASE WHEN by_zeros IS NOT NULL THEN 'ceros' WHEN by_slip IS NOT NULL THEN 'un_caracter'
            ELSE 'ninguna' END AS regla,
       len(coalesce(by_zeros, by_slip, [])) AS candidatos,
       if(candidatos = 1, coalesce(by_zeros, by_slip)[1], NULL) AS id_sugerido
FROM compared
