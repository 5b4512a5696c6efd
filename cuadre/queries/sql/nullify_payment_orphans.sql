-- The keys of each payment after its orphans are nulled.
SELECT
    p.id AS source_id, c.id AS contacto_source_id, a.id AS cuenta_bancaria_id, k.id AS centro_costo_id,
    p.plantilla_numeracion_id, p.monto,
    CAST(
        list_count([p.cliente_id, p.cuenta_bancaria_id, p.centro_costo_id]) - list_count([c.id, a.id, k.id])
        AS INTEGER
    ) AS nulled_keys
FROM pagos p
LEFT JOIN contactos c ON c.id = p.cliente_id
LEFT JOIN catalogos a ON a.tabla = 'cuentas_bancarias' AND a.id = p.cuenta_bancaria_id
LEFT JOIN catalogos k ON k.tabla = 'centros_costo' AND k.id = p.centro_costo_id
