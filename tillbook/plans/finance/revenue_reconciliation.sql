WITH counted AS (
    SELECT id_venta, count(*) FILTER (fiado) AS on_credit, count(*) FILTER (NOT fiado) AS paid
    FROM sales GROUP BY id_venta
)
SELECT strftime(recibido, '%Y-%m') AS mes, count(*) AS lineas,
       sum(revenue)::DOUBLE AS importe_lineas,
       coalesce(sum(revenue) FILTER (paid IS NULL), 0)::DOUBLE AS sin_venta,
       coalesce(sum(revenue * (paid + on_credit - 1)), 0)::DOUBLE AS por_repeticion,
       coalesce(sum(revenue * on_credit), 0)::DOUBLE AS fiado,
       coalesce(sum(revenue * paid), 0)::DOUBLE AS pagado
FROM lines LEFT JOIN counted USING (id_venta)
GROUP BY 1
