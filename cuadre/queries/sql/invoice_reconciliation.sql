-- Invoices whose header disagrees with their lines, their payments or its own balance.
WITH sums AS (
    SELECT
        id AS source_id, total, total_pagado, saldo,
        coalesce(list_sum([
            TRY_CAST(line ->> 'total' AS DECIMAL(28, 8)) FOR line IN json_extract(TRY_CAST(items AS JSON), '$[*]')
        ]), 0) AS line_total,
        coalesce(list_sum([
            TRY_CAST(paid ->> 'amount' AS DECIMAL(28, 8))
            FOR paid IN json_extract(TRY_CAST(pagos_aplicados AS JSON), '$[*]')
            IF (paid ->> 'status') IS DISTINCT FROM 'void'
        ]), 0) AS applied_total
    FROM facturas_venta
    WHERE estado IS DISTINCT FROM 'void'
)
SELECT
    *,
    coalesce(abs(total - line_total) <= 0.01, false) AS lines_ok,
    coalesce(abs(total_pagado - applied_total) <= 0.01, false) AS payments_ok,
    coalesce(abs(total - total_pagado - saldo) <= 0.01, false) AS balance_ok
FROM sums
WHERE NOT (lines_ok AND payments_ok AND balance_ok)
