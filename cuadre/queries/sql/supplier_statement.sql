-- Each supplier's entries in order, with a running balance.
WITH entries AS (
    SELECT 'facturas_compra' AS tabla, id, proveedor_id, fecha, estado, coalesce(total, 0) AS amount
    FROM facturas_compra
    UNION ALL SELECT 'notas_debito', id, cliente_id, fecha, estado_emision, coalesce(-total, 0) FROM notas_debito
    WHERE estado_emision IS DISTINCT FROM 'draft'
    UNION ALL SELECT 'pagos', id, cliente_id, fecha, estado, coalesce(-monto, 0) FROM pagos WHERE tipo = 'out'
)
SELECT
    tabla, id AS source_id, proveedor_id AS proveedor_source_id, fecha, amount,
    row_number() OVER account AS entry_no, sum(amount) OVER account AS balance
FROM entries
WHERE estado IS DISTINCT FROM 'void' AND proveedor_id IS NOT NULL AND fecha IS NOT NULL
WINDOW account AS (PARTITION BY proveedor_id ORDER BY fecha, tabla, id)
