-- Payment headers.
SELECT
    id AS source_id, numero, tipo, fecha, monto, estado, metodo_pago, cliente_id AS contacto_source_id,
    cuenta_bancaria_id, centro_costo_id, plantilla_numeracion_id, observaciones,
    timezone('UTC', sincronizado_en) AS source_sync_at
FROM pagos
