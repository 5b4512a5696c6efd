-- Payments that follow an equal one within three days.
WITH steps AS (
    SELECT *, fecha - lag(fecha) OVER (PARTITION BY cliente_id, tipo, monto ORDER BY fecha, id) AS waited
    FROM pagos
    WHERE estado IS DISTINCT FROM 'void' AND monto > 0
        AND cliente_id IS NOT NULL AND tipo IS NOT NULL AND fecha IS NOT NULL
), chained AS (
    SELECT *, count(*) FILTER (waited > 3) OVER (PARTITION BY cliente_id, tipo, monto ORDER BY fecha, id) AS chain_no
    FROM steps
)
SELECT
    id AS source_id, cliente_id AS contacto_source_id, fecha, monto,
    first_value(id) OVER (one_chain ORDER BY fecha, id) AS first_source_id,
    CAST(fecha - min(fecha) OVER one_chain AS INTEGER) AS days_after,
    count(*) OVER one_chain AS chain_size
FROM chained
WINDOW one_chain AS (PARTITION BY cliente_id, tipo, monto, chain_no)
QUALIFY source_id <> first_source_id
