-- Supplier bill headers.
SELECT
    id AS source_id, proveedor_id AS proveedor_source_id, fecha, fecha_vencimiento, estado, total,
    total_pagado, saldo, bodega_id, centro_costo_id, sujeta_proporcionalidad, observaciones,
    CAST(coalesce(json_array_length(TRY_CAST(compras AS JSON)), 0) AS INTEGER) AS num_items,
    timezone('UTC', sincronizado_en) AS source_sync_at
FROM facturas_compra
