WITH codes AS (
    SELECT code, coalesce(id_principal, id_sugerido, code) AS final
    FROM (SELECT id_producto AS code FROM lines UNION SELECT id_producto FROM products)
    LEFT JOIN {{barcode_repair}} ON codigo = code
    LEFT JOIN {{duplicate_products}} ON id_producto = coalesce(id_sugerido, code)
),
per_code AS (
    FROM codes
    LEFT JOIN (SELECT id_producto AS code, min(base) AS base FROM stock GROUP BY ALL) USING (code)
    LEFT JOIN (
        SELECT id_producto AS code, count(*) AS scans, sum(units) FILTER (NOT archivada) AS sold
        FROM lines GROUP BY ALL
    ) USING (code)
)
SELECT final AS id_producto,
       coalesce(list(code ORDER BY code) FILTER (code <> final), []) AS codigos,
       coalesce(sum(scans) FILTER (code <> final), 0)::BIGINT AS lineas_cambiadas,
       sum(base)::DOUBLE AS stock_base, (sum(base) - coalesce(sum(sold), 0))::DOUBLE AS stock_actual
FROM per_code
GROUP BY final
HAVING count(base) > 0
