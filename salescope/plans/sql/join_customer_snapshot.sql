-- Scoped lines with the attributes of their stored month's customer snapshot (one row per
-- month and customer, greatest centre, unit, gerencia, direccion first).
WITH snap AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY mes, cliente_id
            ORDER BY centro DESC NULLS LAST, unidad_negocio_revenue_volumen_meta DESC NULLS LAST,
                     gerencia DESC NULLS LAST, direccion DESC NULLS LAST) AS rn
        FROM dm_cliente) WHERE rn = 1
)
SELECT a.numero_documento_venta, a.posicion_venta, a.cliente_id, a.material_id, a.fecha_venta, a.mes,
    a.direccion, a.gerencia, a.agrupador, a.estratificacion, a.hl, a.caja_fisica, a.caja_equivalente, a.gsi,
    a.excise, a.descuento, a.nr, c.centro, c.unidad_negocio_revenue_volumen_meta AS UN_META,
    c.gerencia AS gerencia_cliente, c.direccion AS direccion_cliente
FROM dm_venta a LEFT JOIN snap c ON c.cliente_id = a.cliente_id AND c.mes = a.mes
WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  AND a.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
  AND a.indicadores_comerciales = 1
  AND a.direccion = 'PE Dir Centro Orient'
