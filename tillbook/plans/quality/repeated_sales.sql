WITH repeated AS (
    SELECT id_venta, count(*) AS copias,
           count(DISTINCT (dated, momento, metodo, cliente)) AS versiones,
           count(DISTINCT fiado) = 2 AS fiado_en_duda
    FROM sales
    GROUP BY id_venta
    HAVING copias > 1
)
SELECT repeated.*, coalesce(sum(revenue * (copias - 1)), 0)::DOUBLE AS importe_sobrante
FROM repeated LEFT JOIN lines USING (id_venta)
GROUP BY ALL
