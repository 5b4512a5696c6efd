-- Receivables and payables per contact by days overdue on 2025-06-30.
WITH documents AS (
    SELECT 'receivable' AS side, cliente_id AS contact_id, estado, saldo, fecha, fecha_vencimiento FROM facturas_venta
    UNION ALL SELECT 'payable', proveedor_id, estado, saldo, fecha, fecha_vencimiento FROM facturas_compra
), aged AS (
    SELECT
        side, contact_id, count(*) AS documents,
        coalesce(sum(saldo) FILTER (overdue IS NULL OR overdue <= 0), 0) AS not_due,
        coalesce(sum(saldo) FILTER (overdue BETWEEN 1 AND 30), 0) AS days_1_30,
        coalesce(sum(saldo) FILTER (overdue BETWEEN 31 AND 60), 0) AS days_31_60,
        coalesce(sum(saldo) FILTER (overdue BETWEEN 61 AND 90), 0) AS days_61_90,
        coalesce(sum(saldo) FILTER (overdue > 90), 0) AS days_over_90,
        sum(saldo) AS balance
    FROM (SELECT *, DATE '2025-06-30' - coalesce(fecha_vencimiento, fecha) AS overdue FROM documents)
    WHERE estado IS DISTINCT FROM 'void' AND saldo > 0
    GROUP BY ALL
)
SELECT aged.*, limite_credito, coalesce(balance > limite_credito, false) AS over_limit
FROM aged
LEFT JOIN contactos ON side = 'receivable' AND contactos.id = contact_id
