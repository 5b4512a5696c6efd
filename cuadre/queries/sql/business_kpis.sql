-- The ten key figures of the business.
SELECT kpi, CAST(coalesce(figure, 0) AS DECIMAL(38, 8)) AS kpi_value
FROM (
    SELECT 'amount_invoiced' AS kpi, sum(total) AS figure FROM facturas_venta
    UNION ALL SELECT 'amount_quoted', sum(total) FROM cotizaciones
    UNION ALL SELECT 'payment_flow', sum(monto) FROM pagos
    UNION ALL SELECT 'contacts', count(*) FROM contactos
    UNION ALL SELECT 'clients', count(*) FROM contactos WHERE TRY_CAST(tipo AS JSON) ILIKE '%client%'
    UNION ALL SELECT 'suppliers', count(*) FROM contactos WHERE TRY_CAST(tipo AS JSON) ILIKE '%provider%'
    UNION ALL SELECT 'products', count(*) FROM productos
    UNION ALL SELECT 'invoices', count(*) FROM facturas_venta
    UNION ALL SELECT 'bills', count(*) FROM facturas_compra
    UNION ALL SELECT 'purchase_orders', count(*) FROM ordenes_compra
)
