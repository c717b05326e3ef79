-- Unmatched and repeated lines of each master join over the default scope.
WITH s AS (SELECT * FROM dm_venta a WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  AND a.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
  AND a.indicadores_comerciales = 1 AND a.direccion = 'PE Dir Centro Orient'),
k AS (
    SELECT 'dm_material' AS maestro, s.gsi, (SELECT COUNT(*) FROM dm_material m WHERE m.material_id = s.material_id) AS k FROM s
    UNION ALL
    SELECT 'dm_cliente', s.gsi, (SELECT COUNT(*) FROM dm_cliente c WHERE c.cliente_id = s.cliente_id) FROM s
    UNION ALL
    SELECT 'revenue_maestro_sku', s.gsi, (SELECT COUNT(*) FROM revenue_maestro_sku r WHERE r.sku = s.material_id) FROM s
)
SELECT maestro,
    COUNT(*) FILTER (WHERE k = 0) AS lineas_sin_match,
    CAST(SUM(gsi) FILTER (WHERE k = 0) AS DECIMAL(28,6)) AS gsi_sin_match,
    CAST(COALESCE(SUM(k - 1) FILTER (WHERE k > 1), 0) AS BIGINT) AS lineas_extra,
    CAST(COALESCE(SUM(gsi * (k - 1)) FILTER (WHERE k > 1), 0) AS DECIMAL(38,6)) AS gsi_extra
FROM k GROUP BY maestro
