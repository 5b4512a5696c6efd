"""Expected output schema of each built-in query, as a DDL string."""

SCHEMAS = {
    "approx_active_clients": "month_start date, documents bigint, clients bigint, clients_12m bigint",
    "approx_amount_quantiles": (
        "tabla string, doc_year int, documents bigint, min_amount decimal(28,8), p50 decimal(28,8), "
        "p90 decimal(28,8), p99 decimal(28,8), max_amount decimal(28,8)"
    ),
    "bank_daily_balance": (
        "cuenta_bancaria_id string, fecha date, known_account boolean, inflow decimal(38,8), outflow decimal(38,8), "
        "balance decimal(38,8)"
    ),
    "bill_payment_reconciliation": (
        "bill_id string, payment_id string, bill_amount decimal(38,8), payment_amount decimal(38,8), status string"
    ),
    "bill_withholdings": (
        "factura_compra_source_id string, linea bigint, proveedor_source_id string, fecha date, retencion_id string, "
        "monto decimal(28,8), nombre string, tipo string, tipo_retencion_606 string, porcentaje decimal(28,8)"
    ),
    "bronze_add_columns": (
        "tabla string, id string, cliente_nombre string, tasa_cambio decimal(28,8), cuenta_bancaria_nombre string, "
        "num_campos int, sincronizado_en timestamp"
    ),
    "bronze_backfill": (
        "entity string, tabla string, status string, received bigint, inserted bigint, updated bigint, "
        "row_count bigint"
    ),
    "bronze_column_profile": (
        "tabla string, column_name string, records bigint, present bigint, filled bigint, true_count bigint, "
        "value_sum decimal(38,8)"
    ),
    "bronze_incremental_sync": (
        "entity string, tabla string, sync_mode string, status string, received bigint, inserted bigint, "
        "updated bigint, row_count bigint"
    ),
    "bronze_mapping_drift": "tabla string, row_count bigint, drifted_rows bigint, drifted_values bigint",
    "business_kpis": "kpi string, kpi_value decimal(38,8)",
    "check_ownership_links": "tabla string, factura_source_id string, item_linea bigint, impuesto_linea bigint",
    "client_statement": (
        "tabla string, source_id string, cliente_source_id string, fecha date, amount decimal(28,8), entry_no bigint, "
        "balance decimal(38,8)"
    ),
    "contact_clusters": "source_id string, cluster_id string, cluster_size bigint",
    "contact_name_matches": "source_id_a string, source_id_b string, distance int",
    "contact_profile": (
        "clientes bigint, proveedores bigint, sin_rnc bigint, con_municipio bigint, con_credito bigint"
    ),
    "credit_note_reconciliation": (
        "factura_source_id string, applications bigint, credited decimal(38,8), total decimal(28,8), status string"
    ),
    "days_to_pay_model": "source_id string, actual_days int, predicted_days double",
    "delete_contacts_set_null": "tabla string, source_id string, action string, contact_id string",
    "delete_invoices_cascade": "tabla string, factura_source_id string, linea bigint, impuesto_linea bigint",
    "duplicate_key_audit": (
        "run_id bigint, entity string, id string, copies bigint, pages bigint, first_offset bigint, "
        "last_offset bigint, same_page boolean"
    ),
    "duplicate_payments": (
        "source_id string, contacto_source_id string, fecha date, monto decimal(28,8), first_source_id string, "
        "days_after int, chain_size bigint"
    ),
    "field_drift_census": (
        "entity string, field string, json_type string, records bigint, first_run bigint, last_run bigint, "
        "mapped boolean"
    ),
    "fiscal_number_audit": "issue string, series string, first_no bigint, last_no bigint, invoices bigint",
    "flatten_applied_payments": (
        "tabla string, documento_source_id string, linea bigint, pago_id bigint, numero_pago string, prefijo string, "
        "fecha string, estado string, monto decimal(28,8), metodo_pago string, anotacion string, observaciones string"
    ),
    "flatten_child_tables": "tabla string, row_count bigint, parents bigint, max_linea bigint",
    "flatten_credit_note_invoices": (
        "nota_credito_source_id string, linea bigint, factura_id bigint, numero_factura string, prefijo string, "
        "numero_completo string, fecha string, fecha_vencimiento string, total_factura decimal(28,8), "
        "monto_aplicado decimal(28,8), saldo decimal(28,8)"
    ),
    "flatten_credit_note_lines": (
        "nota_credito_source_id string, linea bigint, item_id bigint, nombre string, referencia string, "
        "descripcion string, cantidad decimal(28,8), precio_unitario decimal(28,8), "
        "descuento_porcentaje decimal(28,8), subtotal decimal(28,8), total decimal(28,8)"
    ),
    "flatten_invoice_lines": (
        "factura_source_id string, linea bigint, item_id bigint, nombre string, unidad string, referencia string, "
        "tipo_item string, descripcion string, cantidad decimal(28,8), precio_unitario decimal(28,8), "
        "descuento_porcentaje decimal(28,8), descuento_monto decimal(28,8), total decimal(28,8), "
        "tipo_descuento string, id_item_remission string"
    ),
    "flatten_kit_components": (
        "producto_source_id string, linea bigint, cantidad decimal(28,8), precio decimal(28,8), subitem_id string, "
        "nombre string, tipo string, estado string, referencia string, descripcion string, "
        "stock_disponible decimal(28,8), unidad string, costo_unitario decimal(28,8)"
    ),
    "flatten_line_taxes": (
        "tabla string, documento_source_id string, item_linea bigint, impuesto_linea bigint, impuesto_id string, "
        "nombre string, tipo string, monto decimal(28,8), porcentaje string, estado string, deducible boolean, "
        "descripcion string"
    ),
    "flatten_payment_bills": (
        "pago_source_id string, linea bigint, factura_id bigint, numero_factura string, fecha string, "
        "fecha_vencimiento string, total_factura decimal(28,8), monto_aplicado decimal(28,8)"
    ),
    "flatten_product_taxes": (
        "producto_source_id string, linea bigint, impuesto_id string, nombre string, tipo string, porcentaje string, "
        "estado string, deducible string, descripcion string"
    ),
    "flatten_purchase_lines": (
        "tabla string, documento_source_id string, linea bigint, item_id bigint, nombre string, "
        "cantidad decimal(28,8), precio_unitario decimal(28,8), descuento decimal(28,8), subtotal decimal(28,8), "
        "monto_impuesto decimal(28,8), total decimal(28,8), observaciones string"
    ),
    "flatten_quote_lines": (
        "cotizacion_source_id string, linea bigint, item_id bigint, nombre string, referencia string, "
        "descripcion string, cantidad decimal(28,8), precio_unitario decimal(28,8), "
        "descuento_porcentaje decimal(28,8), total decimal(28,8)"
    ),
    "full_refresh": "tabla string, row_count bigint, nulled_keys bigint",
    "full_refresh_resume": (
        "source_id string, cliente_source_id string, vendedor_source_id string, estado string, total decimal(28,8), "
        "line_count bigint, tax_count bigint, tax_amount decimal(38,8)"
    ),
    "invoice_line_facts": (
        "factura_source_id string, linea bigint, fecha date, cliente string, vendedor string, producto string, "
        "categoria string, cantidad decimal(28,8), total decimal(28,8), impuesto decimal(38,8), costo decimal(38,8), "
        "margen decimal(38,8)"
    ),
    "invoice_reconciliation": (
        "source_id string, total decimal(28,8), total_pagado decimal(28,8), saldo decimal(28,8), "
        "line_total decimal(38,8), applied_total decimal(38,8), lines_ok boolean, payments_ok boolean, "
        "balance_ok boolean"
    ),
    "invoice_status_history": (
        "source_id string, version_no int, estado string, total decimal(28,8), saldo decimal(28,8), "
        "valid_from timestamp, valid_to timestamp"
    ),
    "invoices_by_status": "is_total boolean, estado string, documents bigint, amount decimal(38,8)",
    "kit_explosion": "kit_id string, component_id string, quantity double, depth int, cyclic boolean",
    "listing_status": (
        "run_id bigint, entity string, pages bigint, end_offset bigint, kept_pages bigint, status string, "
        "accepted bigint"
    ),
    "load_bronze_only_documents": (
        "tabla string, id string, numero string, cliente_id string, bodega_id string, cotizacion_id string, "
        "fecha date, estado string, total decimal(28,8), fecha_fin date, fechas_editables boolean, detail_count int, "
        "sincronizado_en timestamp"
    ),
    "load_catalogs": (
        "tabla string, id string, nombre string, estado string, flag boolean, amount decimal(28,8), "
        "sincronizado_en timestamp"
    ),
    "monthly_vat": (
        "month_start date, charged decimal(38,8), credited decimal(38,8), deductible decimal(38,8), "
        "not_deductible decimal(38,8), vat_due decimal(38,8)"
    ),
    "nullify_payment_orphans": (
        "source_id string, contacto_source_id string, cuenta_bancaria_id string, centro_costo_id string, "
        "plantilla_numeracion_id string, monto decimal(28,8), nulled_keys int"
    ),
    "open_balance_aging": (
        "side string, contact_id string, documents bigint, not_due decimal(38,8), days_1_30 decimal(38,8), "
        "days_31_60 decimal(38,8), days_61_90 decimal(38,8), days_over_90 decimal(38,8), balance decimal(38,8), "
        "limite_credito decimal(28,8), over_limit boolean"
    ),
    "orphan_audit": "child string, fk_column string, parent string, orphans bigint, action string",
    "payment_anomalies": (
        "source_id string, contacto_source_id string, contacto string, cuenta_bancaria_id string, "
        "cuenta_bancaria string, tipo string, fecha date, monto decimal(28,8), usual_amount double, score double, "
        "unusual boolean, reason string, review_rank bigint"
    ),
    "payment_review_model": "id bigint, veredicto string, error_probability double",
    "payments_by_type": "is_total boolean, tipo string, documents bigint, amount decimal(38,8), report_order int",
    "product_category_model": "source_id string, categoria_id string, predicted_id string",
    "products_bought_together": (
        "item_a bigint, item_b bigint, together bigint, baskets_a bigint, baskets_b bigint, lift double"
    ),
    "quality_summary": "tabla string, issue string, affected bigint, total_rows bigint, pct decimal(4,1)",
    "quote_conversion": (
        "month_start date, vendedor_source_id string, quotes bigint, billed bigint, quoted_value decimal(38,8), "
        "billed_value decimal(38,8), win_rate double"
    ),
    "quote_invoice_match": (
        "cotizacion_source_id string, factura_source_id string, days_to_invoice int, candidates bigint"
    ),
    "quote_win_model": "source_id string, won boolean, win_probability double",
    "quotes_by_status": "is_total boolean, estado string, documents bigint, amount decimal(38,8), report_order int",
    "recover_missing_parents": (
        "parent string, source_id string, documents bigint, first_date date, last_date date, nombre string, "
        "names bigint"
    ),
    "rejected_records": "run_id bigint, entity string, start_offset bigint, record_pos int, id string, reason string",
    "relation_audit": (
        "constraint_name string, child string, child_key string, parent string, parent_key string, key_type string, "
        "on_delete string, linked bigint, null_keys bigint, orphans bigint"
    ),
    "repair_foreign_keys": (
        "child string, fk_column string, parent string, constraint_name string, nulled bigint, linked bigint, "
        "already_null bigint"
    ),
    "run_summary": (
        "run_id bigint, listings bigint, broken_listings bigint, unfinished_listings bigint, pages bigint, "
        "stray_pages bigint, accepted bigint, finished_at timestamp"
    ),
    "sales_rollup": (
        "depth int, month_start date, vendedor_source_id string, bodega_id string, invoices bigint, clients bigint, "
        "amount decimal(38,8), balance decimal(38,8)"
    ),
    "silver_catalogos": (
        "tabla string, source_id string, nombre string, codigo string, descripcion string, tipo string, "
        "porcentaje decimal(28,8), dias decimal(28,8), es_principal boolean, centro_costo_id string, "
        "tipo_retencion_606 string, calculado_por string, numero string, saldo_inicial decimal(28,8), "
        "fecha_saldo_inicial date, estado string, source_sync_at timestamp"
    ),
    "silver_contactos": (
        "source_id string, nombre string, rnc string, tipo_identificacion string, es_cliente boolean, "
        "es_proveedor boolean, email string, telefono string, dir_descripcion string, dir_municipio string, "
        "dir_provincia string, dir_pais string, limite_credito decimal(28,8), lista_precio_id string, "
        "vendedor_id string, termino_pago_id string, uuid string, fecha_creacion timestamp, "
        "fecha_actualizacion timestamp, estado string, source_sync_at timestamp"
    ),
    "silver_cotizaciones": (
        "source_id string, numero string, cliente_source_id string, vendedor_source_id string, fecha date, "
        "fecha_vencimiento date, estado string, moneda_codigo string, moneda_simbolo string, "
        "tasa_cambio decimal(28,8), total decimal(28,8), bodega_id string, centro_costo_id string, "
        "lista_precio_id string, plantilla_numeracion_id string, observaciones string, num_items int, "
        "source_sync_at timestamp"
    ),
    "silver_facturas_compra": (
        "source_id string, proveedor_source_id string, fecha date, fecha_vencimiento date, estado string, "
        "total decimal(28,8), total_pagado decimal(28,8), saldo decimal(28,8), bodega_id string, "
        "centro_costo_id string, sujeta_proporcionalidad boolean, observaciones string, num_items int, "
        "source_sync_at timestamp"
    ),
    "silver_facturas_venta": (
        "source_id string, ncf string, cliente_source_id string, vendedor_source_id string, fecha date, "
        "fecha_vencimiento date, estado string, subtotal decimal(28,8), subtotal_con_descuento decimal(28,8), "
        "descuento_monto decimal(28,8), impuesto_monto decimal(28,8), total decimal(28,8), "
        "total_pagado decimal(28,8), saldo decimal(28,8), metodo_pago string, tipo_pago string, tipo_ingreso string, "
        "bodega_id string, centro_costo_id string, lista_precio_id string, termino_pago_id string, "
        "plantilla_numeracion_id string, observaciones string, num_items int, source_sync_at timestamp"
    ),
    "silver_incremental_merge": (
        "source_id string, cliente_source_id string, estado string, total decimal(28,8), line_count bigint, "
        "tax_count bigint, line_total decimal(38,8), change string"
    ),
    "silver_notas": (
        "tabla string, source_id string, cliente_source_id string, fecha date, tipo string, estado string, "
        "subtotal decimal(28,8), descuento_monto decimal(28,8), impuesto_monto decimal(28,8), total decimal(28,8), "
        "saldo decimal(28,8), total_aplicado decimal(28,8), bodega_id string, centro_costo_id string, "
        "observaciones string, source_sync_at timestamp"
    ),
    "silver_ordenes_compra": (
        "source_id string, proveedor_source_id string, fecha date, fecha_entrega date, estado string, "
        "subtotal decimal(28,8), total decimal(28,8), bodega_id string, centro_costo_id string, observaciones string, "
        "num_items int, source_sync_at timestamp"
    ),
    "silver_pagos": (
        "source_id string, numero string, tipo string, fecha date, monto decimal(28,8), estado string, "
        "metodo_pago string, contacto_source_id string, cuenta_bancaria_id string, centro_costo_id string, "
        "plantilla_numeracion_id string, observaciones string, source_sync_at timestamp"
    ),
    "silver_productos": (
        "source_id string, nombre string, descripcion string, tipo string, tipo_item string, estado string, "
        "referencia string, precio_1 decimal(28,8), precio_2 decimal(28,8), costo decimal(28,8), "
        "stock_disponible decimal(28,8), unidad string, tiene_itbis boolean, categoria_id string, "
        "source_sync_at timestamp"
    ),
    "silver_publish_gate": (
        "tabla string, candidate_rows bigint, key_violations bigint, status string, visible_rows bigint"
    ),
    "silver_rebuild": "tabla string, bronze_rows bigint, silver_rows bigint, estado string",
    "silver_staleness": (
        "tabla string, silver_rows bigint, missing_rows bigint, stale_rows bigint, status_changes bigint, "
        "silver_as_of timestamp, bronze_as_of timestamp"
    ),
    "silver_usuarios": (
        "source_id string, nombre string, apellido string, nombre_completo string, email string, "
        "nombre_usuario string, rol string, cargo string, telefono string, codigo_telefono string, idioma string, "
        "estado string, source_sync_at timestamp"
    ),
    "soft_reference_audit": (
        "child string, parent string, row_count bigint, null_refs bigint, dangling bigint, missing_parents bigint"
    ),
    "source_deletions": "source_id string, nombre string, estado string, last_seen timestamp, invoice_lines bigint",
    "stock_movements": (
        "item_id bigint, bodega_id string, sold decimal(38,8), returned decimal(38,8), adjusted_in decimal(38,8), "
        "adjusted_out decimal(38,8), net_change decimal(38,8)"
    ),
    "stream_bronze_sync": (
        "tabla string, id string, estado string, fecha date, total decimal(28,8), sincronizado_en timestamp"
    ),
    "stream_listing_completeness": (
        "run_id bigint, entity string, end_offset bigint, kept_pages bigint, records bigint, missing_pages bigint, "
        "state string"
    ),
    "stream_orphan_watch": (
        "entity string, id string, contact_id string, document_at timestamp, contact_at timestamp, state string"
    ),
    "stream_quotes_by_status": "estado string, documents bigint, amount decimal(38,8)",
    "stream_silver_invoice_lines": (
        "factura_source_id string, linea bigint, item_id bigint, cantidad decimal(28,8), "
        "precio_unitario decimal(28,8), total decimal(28,8), source_sync_at timestamp"
    ),
    "strict_line_audit": "tabla string, source_id string, linea bigint, field string, raw_text string",
    "supplier_statement": (
        "tabla string, source_id string, proveedor_source_id string, fecha date, amount decimal(28,8), "
        "entry_no bigint, balance decimal(38,8)"
    ),
    "supplier_tax_summary": (
        "month_start date, proveedor_source_id string, nombre string, rnc string, bills bigint, "
        "billed decimal(38,8), vat decimal(38,8), withheld decimal(38,8)"
    ),
    "sync_plan": (
        "entity string, sync_mode string, watermark date, source_total bigint, local_count bigint, skipped boolean"
    ),
    "sync_state_advance": "id string, last_full timestamp, last_incr timestamp, updated_at timestamp",
    "table_audit": "tabla string, row_count bigint, key_columns int, key_violations bigint, json_columns int",
    "top_products": (
        "month_start date, product_rank int, item_id bigint, nombre string, revenue decimal(38,8), "
        "quantity decimal(38,8)"
    ),
    "trial_balance": (
        "account_id string, month_start date, nombre string, debit decimal(38,8), credit decimal(38,8), "
        "net decimal(38,8), journals bigint, unbalanced_journals bigint"
    ),
    "unwrap_pages": (
        "run_id bigint, entity string, start_offset bigint, record_pos int, envelope string, id string, "
        "field_count int, record string"
    ),
    "upsert_contactos": (
        "id string, nombre string, estado string, correo string, telefono_principal string, "
        "telefono_secundario string, celular string, limite_credito decimal(28,8), lista_precio_id string, "
        "vendedor_id string, termino_pago_id string, fecha_creacion timestamp, fecha_actualizacion timestamp, "
        "uuid string, sincronizado_en timestamp, change string"
    ),
    "upsert_facturas_venta": (
        "id string, numero string, plantilla_numeracion_id string, cliente_id string, fecha date, "
        "fecha_vencimiento date, estado string, subtotal decimal(28,8), subtotal_con_descuento decimal(28,8), "
        "total decimal(28,8), total_pagado decimal(28,8), saldo decimal(28,8), metodo_pago string, tipo_pago string, "
        "tipo_ingreso string, vendedor_id string, bodega_id string, centro_costo_id string, lista_precio_id string, "
        "termino_pago_id string, observaciones string, num_items int, sincronizado_en timestamp"
    ),
}
