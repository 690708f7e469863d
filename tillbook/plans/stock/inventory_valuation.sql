SELECT id_categoria, nombre_categoria, count(*) AS productos,
       count(*) FILTER (on_hand < 0) AS negativos,
       coalesce(sum(on_hand) FILTER (on_hand > 0), 0)::DOUBLE AS unidades,
       coalesce(sum(on_hand * precio_compra) FILTER (on_hand > 0), 0)::DOUBLE AS valor_costo,
       coalesce(sum(on_hand * precio_venta) FILTER (on_hand > 0), 0)::DOUBLE AS valor_venta
FROM stock LEFT JOIN category_name USING (id_categoria)
GROUP BY id_categoria, nombre_categoria
