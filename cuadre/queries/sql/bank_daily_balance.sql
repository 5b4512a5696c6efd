-- Daily cash flow and running balance per bank account.
WITH days AS (
    SELECT
        cuenta_bancaria_id, fecha,
        coalesce(sum(monto) FILTER (tipo = 'in'), 0) AS inflow,
        coalesce(sum(monto) FILTER (tipo = 'out'), 0) AS outflow
    FROM pagos
    WHERE estado IS DISTINCT FROM 'void' AND tipo IN ('in', 'out')
        AND fecha IS NOT NULL AND cuenta_bancaria_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    cuenta_bancaria_id, fecha, a.id IS NOT NULL AS known_account, inflow, outflow,
    coalesce(saldo_inicial, 0) + sum(inflow - outflow) OVER (PARTITION BY cuenta_bancaria_id ORDER BY fecha)
        AS balance
FROM days
LEFT JOIN catalogos a ON a.tabla = 'cuentas_bancarias' AND a.id = cuenta_bancaria_id
