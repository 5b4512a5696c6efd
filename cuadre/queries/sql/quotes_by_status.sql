-- Count and value of quotes per status, with a grand total.
SELECT *, CAST(row_number() OVER (ORDER BY is_total, documents DESC, estado NULLS LAST) AS INTEGER) AS report_order
FROM (
    SELECT grouping(estado) = 1 AS is_total, estado, count(*) AS documents, coalesce(sum(total), 0) AS amount
    FROM cotizaciones
    GROUP BY ROLLUP (estado)
)
