-- Count and value of payments per direction, with the total flow.
SELECT *, CAST(row_number() OVER (ORDER BY is_total, tipo NULLS LAST) AS INTEGER) AS report_order
FROM (
    SELECT grouping(tipo) = 1 AS is_total, tipo, count(*) AS documents, coalesce(sum(monto), 0) AS amount
    FROM pagos
    GROUP BY ROLLUP (tipo)
)
