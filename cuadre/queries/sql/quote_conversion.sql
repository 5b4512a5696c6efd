-- Quotes and billed quotes per month and seller, in home currency.
WITH quotes AS (
    SELECT
        CAST(date_trunc('month', fecha) AS DATE) AS month_start, u.id AS vendedor_source_id, q.estado = 'billed' AS won,
        coalesce(TRY_CAST(TRY_CAST(moneda AS JSON) ->> 'exchangeRate' AS DECIMAL(28, 8)), 1) AS rate,
        CAST(round(total * rate, 2) AS DECIMAL(38, 8)) AS home_value
    FROM cotizaciones q
    LEFT JOIN catalogos u ON u.tabla = 'usuarios' AND u.id = q.vendedor_id
)
SELECT
    month_start, vendedor_source_id, count(*) AS quotes, count(*) FILTER (won) AS billed,
    coalesce(sum(home_value), 0) AS quoted_value, coalesce(sum(home_value) FILTER (won), 0) AS billed_value,
    count(*) FILTER (won) / count(*) AS win_rate
FROM quotes
GROUP BY ALL
