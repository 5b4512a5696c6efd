-- Each supplier payment as the bill lists it and as the payment lists it.
WITH on_bills AS (
    SELECT
        id AS bill_id,
        CAST(TRY_CAST(regexp_extract(link ->> 'id', '^\d+$') AS BIGINT) AS VARCHAR) AS payment_id,
        coalesce(sum(TRY_CAST(link ->> 'amount' AS DECIMAL(28, 8))), 0) AS bill_amount
    FROM facturas_compra, unnest(TRY_CAST(pagos_aplicados AS JSON) -> '$[*]') AS links (link)
    WHERE payment_id IS NOT NULL
    GROUP BY ALL
), on_payments AS (
    SELECT
        CAST(TRY_CAST(regexp_extract(link ->> 'id', '^\d+$') AS BIGINT) AS VARCHAR) AS bill_id,
        id AS payment_id,
        coalesce(sum(TRY_CAST(link ->> 'amount' AS DECIMAL(28, 8))), 0) AS payment_amount
    FROM pagos, unnest(TRY_CAST(facturas_compra_aplicadas AS JSON) -> '$[*]') AS links (link)
    WHERE bill_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    bill_id, payment_id, bill_amount, payment_amount,
    CASE
        WHEN payment_amount IS NULL THEN 'only_bill'
        WHEN bill_amount IS NULL THEN 'only_payment'
        WHEN abs(bill_amount - payment_amount) <= 0.01 THEN 'matched'
        ELSE 'differs'
    END AS status
FROM on_bills FULL JOIN on_payments USING (bill_id, payment_id)
