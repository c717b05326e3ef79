-- Lines on which each other territory basis disagrees with the at-sale pair, every territory.
WITH cur AS (SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cliente_id
        ORDER BY mes DESC, centro DESC NULLS LAST, unidad_negocio_revenue_volumen_meta DESC NULLS LAST,
                 gerencia DESC NULLS LAST, direccion DESC NULLS LAST) AS rn
    FROM dm_cliente) WHERE rn = 1),
s AS (
    SELECT a.*, c.direccion AS d_cur, c.gerencia AS g_cur
    FROM dm_venta a LEFT JOIN cur c ON c.cliente_id = a.cliente_id
    WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  AND a.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
  AND a.indicadores_comerciales = 1
), b AS (
    SELECT 'historia' AS basis, gsi,
        (direccion IS DISTINCT FROM direccion_historia OR gerencia IS DISTINCT FROM gerencia_historia) AS hit FROM s
    UNION ALL SELECT 'venta', gsi,
        (direccion IS DISTINCT FROM direccion_venta OR gerencia IS DISTINCT FROM gerencia_venta) FROM s
    UNION ALL SELECT 'current', gsi,
        (direccion IS DISTINCT FROM d_cur OR gerencia IS DISTINCT FROM g_cur) FROM s
)
SELECT basis, COUNT(*) FILTER (WHERE hit) AS lineas, CAST(SUM(gsi) FILTER (WHERE hit) AS DECIMAL(28,6)) AS gsi,
    COUNT(*) AS lineas_total
FROM b GROUP BY basis
