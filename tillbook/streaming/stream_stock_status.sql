SELECT id_producto, min(sold)::DOUBLE AS total_vendido, min(on_hand)::DOUBLE AS stock_actual,
       if(min(on_hand) < 0, 'REVISAR: Stock Negativo',
          if(min(on_hand) > max(minimum), 'OK', 'ALERTA: Stock Bajo')) AS estado_inventario,
       ultimo_recibido
FROM stock
JOIN (SELECT id_producto, max(recibido) AS ultimo_recibido FROM typed_detalle_ventas GROUP BY ALL)
    USING (id_producto)
GROUP BY id_producto, ultimo_recibido
