WITH trimmed AS (
    SELECT nullif(regexp_replace(
               COLUMNS(* EXCLUDE (recibido, is_current)),
               '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
           ), ''),
           recibido, is_current
    FROM (
        SELECT *, true AS is_current FROM ventas
        UNION ALL BY NAME
        SELECT *, false AS is_current FROM ventas_historicas
    )
)
SELECT id_venta, fecha_hora, metodo_pago, cliente_nota, recibido,
       CASE WHEN bool_and(is_current) OVER (PARTITION BY id_venta) THEN 'insertada'
            WHEN is_current THEN 'actualizada' ELSE 'conservada' END AS resultado
FROM trimmed
WHERE id_venta IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_venta
    ORDER BY recibido DESC, is_current DESC, fecha_hora DESC NULLS LAST,
             metodo_pago DESC NULLS LAST, cliente_nota DESC NULLS LAST
) = 1
