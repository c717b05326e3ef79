-- Customers with scoped lines booked under a gerencia other than their current one.
WITH cur AS (SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cliente_id
        ORDER BY mes DESC, centro DESC NULLS LAST, unidad_negocio_revenue_volumen_meta DESC NULLS LAST,
                 gerencia DESC NULLS LAST, direccion DESC NULLS LAST) AS rn
    FROM dm_cliente) WHERE rn = 1)
SELECT a.cliente_id, c.gerencia AS gerencia_actual, COUNT(*) AS lineas_movidas, CAST(SUM(a.gsi) AS DECIMAL(28,6)) AS gsi_movido
FROM dm_venta a JOIN cur c ON c.cliente_id = a.cliente_id
WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  AND a.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
  AND a.indicadores_comerciales = 1 AND a.gerencia IS DISTINCT FROM c.gerencia
GROUP BY 1, 2
