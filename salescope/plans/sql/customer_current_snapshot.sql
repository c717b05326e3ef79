-- One current row per customer: greatest month, ties by greatest centre, unit, gerencia, direccion.
WITH cur AS (SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cliente_id
        ORDER BY mes DESC, centro DESC NULLS LAST, unidad_negocio_revenue_volumen_meta DESC NULLS LAST,
                 gerencia DESC NULLS LAST, direccion DESC NULLS LAST) AS rn
    FROM dm_cliente) WHERE rn = 1)
SELECT cliente_id, mes, direccion, gerencia, centro, unidad_negocio_revenue_volumen_meta FROM cur
