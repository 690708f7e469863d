WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id_detalle ORDER BY recibido DESC, units DESC, price DESC, archivada DESC
    ) > 1 AS removed
    FROM lines WHERE id_detalle IS NOT NULL
)
SELECT id_detalle, count(*) AS copias, count(DISTINCT archivada) = 2 AS en_ambos_niveles,
       sum(units) FILTER (removed)::DOUBLE AS unidades_sobrantes,
       sum(revenue) FILTER (removed)::DOUBLE AS importe_sobrante
FROM ranked
GROUP BY id_detalle
HAVING copias > 1
