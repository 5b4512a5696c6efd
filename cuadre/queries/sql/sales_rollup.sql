-- Sales by month, seller and warehouse with subtotals.
WITH sales AS (
    SELECT
        CAST(date_trunc('month', fecha) AS DATE) AS month_start, u.id AS vendedor_source_id, b.id AS bodega_id,
        c.id AS client, total, saldo
    FROM facturas_venta f
    LEFT JOIN contactos c ON c.id = f.cliente_id
    LEFT JOIN catalogos u ON u.tabla = 'usuarios' AND u.id = f.vendedor_id
    LEFT JOIN catalogos b ON b.tabla = 'bodegas' AND b.id = f.bodega_id
    WHERE f.estado IS DISTINCT FROM 'void'
)
SELECT
    CAST(3 - bit_count(grouping(month_start, vendedor_source_id, bodega_id)) AS INTEGER) AS depth,
    month_start, vendedor_source_id, bodega_id, count(*) AS invoices, count(DISTINCT client) AS clients,
    coalesce(sum(total), 0) AS amount, coalesce(sum(saldo), 0) AS balance
FROM sales
GROUP BY ROLLUP (month_start, vendedor_source_id, bodega_id)
HAVING count(*) > 0
