-- The withholdings of each bill with their catalog entries.
SELECT
    f.id AS factura_compra_source_id, linea, proveedor_id AS proveedor_source_id, fecha,
    held ->> 'id' AS retencion_id, TRY_CAST(held ->> 'amount' AS DECIMAL(28, 8)) AS monto,
    trim(k.nombre, ' ') AS nombre, k.tipo, k.tipo_retencion_606, k.porcentaje
FROM (
    SELECT *, unnest(list) AS held, generate_subscripts(list, 1) AS linea
    FROM (SELECT *, TRY_CAST(retenciones AS JSON) -> '$[*]' AS list FROM facturas_compra)
) f
LEFT JOIN catalogos k ON k.tabla = 'retenciones' AND k.id = (held ->> 'id')
