-- Cleaned contacts.
SELECT
    id AS source_id,
    trim(nombre, ' ') AS nombre,
    coalesce(nullif(trim(identity ->> 'number', ' '), ''), '0000000') AS rnc,
    identity ->> 'type' AS tipo_identificacion,
    contains(roles, 'client') AS es_cliente,
    contains(roles, 'provider') AS es_proveedor,
    correo AS email,
    IF(regexp_full_match(digits, '1?.{10}'), right(digits, 10), NULL) AS telefono,
    address[1] AS dir_descripcion, address[2] AS dir_municipio, address[3] AS dir_provincia, address[4] AS dir_pais,
    limite_credito, lista_precio_id, vendedor_id, termino_pago_id, uuid,
    timezone('UTC', fecha_creacion) AS fecha_creacion,
    timezone('UTC', fecha_actualizacion) AS fecha_actualizacion,
    estado,
    timezone('UTC', sincronizado_en) AS source_sync_at
FROM (
    SELECT
        *,
        TRY_CAST(identificacion AS JSON) AS identity,
        lower(TRY_CAST(tipo AS JSON) ->> '$') AS roles,
        regexp_replace(coalesce(telefono_principal, celular), '\D', '', 'g') AS digits,
        [
            nullif(trim(TRY_CAST(direccion AS JSON) ->> part, ' '), '')
            FOR part IN ['description', 'municipality', 'province', 'country']
        ] AS address
    FROM contactos
)
