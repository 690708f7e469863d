SELECT date_trunc('hour', momento) AS hora, metodo, count(DISTINCT id_venta) AS ventas
FROM sales WHERE dated GROUP BY ALL
