-- Gaps, repeats and malformed values in the fiscal numbers.
WITH numbers AS (
    SELECT trim(numero, ' ') AS ncf, coalesce(regexp_full_match(ncf, '[A-Z][0-9]{10,12}'), false) AS is_valid
    FROM facturas_venta
), used AS (
    SELECT ncf[:3] AS series, CAST(ncf[4:] AS BIGINT) AS sequence_no, count(*) AS invoices
    FROM numbers WHERE is_valid GROUP BY ALL
)
SELECT 'duplicate' AS issue, series, sequence_no AS first_no, sequence_no AS last_no, invoices
FROM used WHERE invoices > 1
UNION ALL
SELECT 'gap', series, sequence_no + 1, lead(sequence_no) OVER (PARTITION BY series ORDER BY sequence_no) - 1 AS gap_end, 0
FROM used QUALIFY gap_end > sequence_no
UNION ALL
SELECT 'malformed', NULL, NULL, NULL, count(*) FROM numbers WHERE NOT is_valid HAVING count(*) > 0
