WITH RECURSIVE traits AS (
    SELECT id_producto, 'code ' || ltrim(id_producto, '0') AS trait FROM products
    UNION
    SELECT id_producto,
           'name ' || regexp_replace(strip_accents(lower(nombre)), '[\t-\r\x85\pZ]+', ' ', 'g')
    FROM products
),
links AS (
    SELECT DISTINCT a.id_producto AS a, b.id_producto AS b FROM traits a JOIN traits b USING (trait)
),
reached AS (
    FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
)
SELECT a AS id_producto, min(b) AS id_principal, count(*) AS miembros
FROM reached
GROUP BY a
HAVING miembros > 1
