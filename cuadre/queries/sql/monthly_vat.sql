-- VAT charged, credited, deductible and due per month.
WITH documents AS (
    SELECT 'charged' AS side, fecha, estado, TRY_CAST(items AS JSON) AS items FROM facturas_venta
    UNION ALL SELECT 'credited', fecha, estado, TRY_CAST(items AS JSON) FROM notas_credito
    UNION ALL SELECT 'paid', fecha, estado, TRY_CAST(compras AS JSON) -> 'categories' FROM facturas_compra
), vat AS (
    SELECT
        CAST(date_trunc('month', fecha) AS DATE) AS month_start,
        IF(side = 'paid' AND (tax ->> 'deductible') = 'true', 'deducted', side) AS kind,
        TRY_CAST(tax ->> 'amount' AS DECIMAL(28, 8)) AS amount
    FROM documents, unnest(items -> '$[*].tax[*]') AS taxes (tax)
    WHERE estado IS DISTINCT FROM 'void' AND (tax ->> 'type') = 'ITBIS'
)
SELECT
    month_start,
    coalesce(sum(amount) FILTER (kind = 'charged'), 0) AS charged,
    coalesce(sum(amount) FILTER (kind = 'credited'), 0) AS credited,
    coalesce(sum(amount) FILTER (kind = 'deducted'), 0) AS deductible,
    coalesce(sum(amount) FILTER (kind = 'paid'), 0) AS not_deductible,
    charged - credited - deductible AS vat_due
FROM vat
GROUP BY month_start
