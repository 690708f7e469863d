WITH recent AS (
    SELECT id_producto, sum(units) AS demand
    FROM pairs
    WHERE dated AND $run_time::DATE - dia BETWEEN 0 AND 27
    GROUP BY id_producto
)
SELECT id_producto, on_hand::DOUBLE AS stock_actual, demand::DOUBLE AS vendido_28d,
       if(on_hand < 0, 0, (28 * on_hand)::DOUBLE / demand::DOUBLE) AS dias_cobertura,
       ceil(minimum + demand * 0.5 - on_hand)::BIGINT AS pedido
FROM stock JOIN recent USING (id_producto)
WHERE demand > 0 AND pedido > 0
