-- Pairs of contacts whose normalized names are at most one edit apart.
WITH names AS (
    SELECT id, trim(regexp_replace(lower(nombre), '[ \t\n\x{00A0}]+', ' ', 'g'), ' ') AS name
    FROM contactos
    WHERE length(name) BETWEEN 8 AND 80
), masks AS (
    -- The two sides of a wildcard that replaces one character or sits between two.
    SELECT id, name, name[:cut] AS head, name[cut + 1 + skipped:] AS tail
    FROM names, range(length(name) + 1) AS cuts (cut), range(2) AS skips (skipped)
    WHERE cut + skipped <= length(name)
)
SELECT DISTINCT a.id AS source_id_a, b.id AS source_id_b, CAST(a.name <> b.name AS INTEGER) AS distance
FROM masks a
JOIN masks b USING (head, tail)
WHERE a.id < b.id
