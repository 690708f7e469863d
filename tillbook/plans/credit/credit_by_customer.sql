SELECT cliente, sum(revenue)::DOUBLE AS total_fiado_historico,
       count(DISTINCT id_venta) AS cantidad_compras_fiadas
FROM sales LEFT JOIN lines USING (id_venta)
WHERE fiado
GROUP BY cliente
