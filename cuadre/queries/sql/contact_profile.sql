-- Five headline counts over the contacts.
SELECT
    count(*) FILTER (TRY_CAST(tipo AS JSON) ILIKE '%client%') AS clientes,
    count(*) FILTER (TRY_CAST(tipo AS JSON) ILIKE '%provider%') AS proveedores,
    count(*) FILTER (coalesce(trim(TRY_CAST(identificacion AS JSON) ->> 'number', ' '), '') IN ('', '0000000'))
        AS sin_rnc,
    count(*) FILTER (trim(TRY_CAST(direccion AS JSON) ->> 'municipality', ' ') <> '') AS con_municipio,
    count(limite_credito) AS con_credito
FROM contactos
