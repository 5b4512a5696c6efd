-- Count and value of sales invoices per status, with a grand total.
SELECT grouping(estado) = 1 AS is_total, estado, count(*) AS documents, coalesce(sum(total), 0) AS amount
FROM facturas_venta
GROUP BY ROLLUP (estado)
