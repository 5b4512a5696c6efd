-- Each client's entries in order, with a running balance.
WITH entries AS (
    SELECT 'facturas_venta' AS tabla, id, cliente_id, fecha, estado, coalesce(total, 0) AS amount FROM facturas_venta
    UNION ALL SELECT 'notas_credito', id, cliente_id, fecha, estado, coalesce(-total, 0) FROM notas_credito
    UNION ALL SELECT 'pagos', id, cliente_id, fecha, estado, coalesce(-monto, 0) FROM pagos WHERE tipo = 'in'
)
SELECT
    tabla, id AS source_id, cliente_id AS cliente_source_id, fecha, amount,
    row_number() OVER account AS entry_no, sum(amount) OVER account AS balance
FROM entries
WHERE estado IS DISTINCT FROM 'void' AND cliente_id IS NOT NULL AND fecha IS NOT NULL
WINDOW account AS (PARTITION BY cliente_id ORDER BY fecha, tabla, id)
