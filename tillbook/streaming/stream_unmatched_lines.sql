SELECT id_detalle, id_venta, id_producto, recibido
FROM lines
WHERE id_venta IS NOT NULL AND NOT EXISTS (
    FROM sales
    WHERE sales.id_venta = lines.id_venta
      AND abs(epoch_us(sales.recibido) - epoch_us(lines.recibido)) <= 3600000000
)
