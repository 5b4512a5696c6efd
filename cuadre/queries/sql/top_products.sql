-- The ten products with the most net revenue in each month.
WITH lines AS (
    SELECT fecha, sign, unnest(TRY_CAST(items AS JSON) -> '$[*]') AS line
    FROM (
        SELECT fecha, estado, items, 1 AS sign FROM facturas_venta
        UNION ALL SELECT fecha, estado, items, -1 FROM notas_credito
    )
    WHERE estado IS DISTINCT FROM 'void' AND fecha IS NOT NULL
), sold AS (
    SELECT
        CAST(date_trunc('month', fecha) AS DATE) AS month_start,
        TRY_CAST(regexp_extract(line ->> 'id', '^\d+$') AS BIGINT) AS item_id,
        coalesce(sum(sign * TRY_CAST(line ->> 'total' AS DECIMAL(28, 8))), 0) AS revenue,
        coalesce(sum(sign * TRY_CAST(line ->> 'quantity' AS DECIMAL(28, 8))), 0) AS quantity
    FROM lines
    WHERE item_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    month_start,
    CAST(row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC, item_id) AS INTEGER) AS product_rank,
    item_id, trim(nombre, ' ')[:80] AS nombre, revenue, quantity
FROM sold
LEFT JOIN productos ON productos.id = CAST(item_id AS VARCHAR)
QUALIFY product_rank <= 10
