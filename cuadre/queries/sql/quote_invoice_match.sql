-- The first invoice to the same client and total within 60 days of each billed quote.
SELECT
    q.id AS cotizacion_source_id,
    first(f.id ORDER BY f.fecha, f.id) AS factura_source_id,
    CAST(min(f.fecha - q.fecha) AS INTEGER) AS days_to_invoice,
    count(f.id) AS candidates
FROM cotizaciones q
LEFT JOIN facturas_venta f
    ON f.cliente_id = q.cliente_id AND f.total = q.total
    AND f.fecha - q.fecha BETWEEN 0 AND 60 AND f.estado IS DISTINCT FROM 'void'
WHERE q.estado = 'billed'
GROUP BY q.id
