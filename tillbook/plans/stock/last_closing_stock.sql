SELECT id_producto, max(mes) AS mes, last_snapshot.stock_cierre::DOUBLE AS stock_cierre
FROM typed_snapshots_inventario JOIN last_snapshot USING (id_producto)
GROUP BY id_producto, last_snapshot.stock_cierre
