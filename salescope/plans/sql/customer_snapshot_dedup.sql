-- One row per snapshot month and customer.
SELECT mes, cliente_id, direccion, gerencia, centro, unidad_negocio_revenue_volumen_meta FROM (
    SELECT *, row_number() OVER (
        PARTITION BY mes, cliente_id
        ORDER BY centro DESC NULLS LAST, unidad_negocio_revenue_volumen_meta DESC NULLS LAST,
                 gerencia DESC NULLS LAST, direccion DESC NULLS LAST) AS rn
    FROM dm_cliente) WHERE rn = 1
