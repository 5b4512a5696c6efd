-- Purchase order headers.
SELECT
    id AS source_id, proveedor_id AS proveedor_source_id, fecha, fecha_entrega, estado, subtotal, total,
    bodega_id, centro_costo_id, observaciones,
    CAST(coalesce(json_array_length(TRY_CAST(compras AS JSON)), 0) AS INTEGER) AS num_items,
    timezone('UTC', sincronizado_en) AS source_sync_at
FROM ordenes_compra
