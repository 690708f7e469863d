SELECT id_detalle, id_venta, id_producto, subtotal::DOUBLE AS subtotal_guardado,
       round(revenue, 2)::DOUBLE AS subtotal_calculado,
       (subtotal - round(revenue, 2))::DOUBLE AS diferencia
FROM lines
WHERE cantidad IS NOT NULL AND precio_venta_aplicado IS NOT NULL
  AND (subtotal IS NULL OR abs(subtotal - round(revenue, 2)) >= 0.01)
