-- Pairs of products that share at least three invoices.
WITH members AS (
    SELECT DISTINCT id, TRY_CAST(regexp_extract(line ->> 'id', '^\d+$') AS BIGINT) AS item
    FROM facturas_venta, unnest(TRY_CAST(items AS JSON) -> '$[*]') AS lines (line)
    WHERE estado IS DISTINCT FROM 'void' AND item IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM members
)
SELECT
    a.item AS item_a, b.item AS item_b, count(*) AS together, a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT id) FROM members) / (a.baskets * b.baskets) AS lift
FROM counted a
JOIN counted b ON a.id = b.id AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets
HAVING together >= 3
