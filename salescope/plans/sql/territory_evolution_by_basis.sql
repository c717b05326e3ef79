-- Volume and net revenue of each territory in 2026 and 2025, under four territory bases.
WITH line AS (
    SELECT * FROM dm_venta WHERE year(fecha_venta) IN (2025, 2026)
      AND estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas') AND indicadores_comerciales = 1),
latest AS (
    SELECT cliente_id, direccion, gerencia FROM dm_cliente
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY mes DESC NULLS LAST, centro DESC NULLS LAST,
        unidad_negocio_revenue_volumen_meta DESC NULLS LAST, gerencia DESC NULLS LAST, direccion DESC NULLS LAST) = 1),
placed AS (
    SELECT 'at_sale' AS basis, direccion, gerencia, fecha_venta, hl, nr FROM line
    UNION ALL SELECT 'historia', direccion_historia, gerencia_historia, fecha_venta, hl, nr FROM line
    UNION ALL SELECT 'venta', direccion_venta, gerencia_venta, fecha_venta, hl, nr FROM line
    UNION ALL SELECT 'current', latest.direccion, latest.gerencia, fecha_venta, hl, nr FROM line LEFT JOIN latest USING (cliente_id))
SELECT basis, direccion, gerencia,
    CAST(SUM(hl) FILTER (year(fecha_venta) = 2026) AS DECIMAL(28,6)) AS HL_actual,
    CAST(SUM(hl) FILTER (year(fecha_venta) = 2025) AS DECIMAL(28,6)) AS HL_anterior,
    CAST(SUM(nr) FILTER (year(fecha_venta) = 2026) AS DECIMAL(28,6)) AS NR_actual,
    CAST(SUM(nr) FILTER (year(fecha_venta) = 2025) AS DECIMAL(28,6)) AS NR_anterior,
    NR_actual::DOUBLE / NULLIF(NR_anterior::DOUBLE, 0) - 1 AS var_nr
FROM placed GROUP BY basis, direccion, gerencia
