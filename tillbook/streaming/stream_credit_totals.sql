SELECT cliente, count(DISTINCT id_venta) AS compras,
       coalesce(sum(revenue), 0)::DOUBLE AS total_fiado
FROM (
    FROM sales WHERE NOT archivada
    QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY recibido DESC, fiado, cliente) = 1
)
LEFT JOIN lines USING (id_venta, archivada)
WHERE fiado
GROUP BY cliente
