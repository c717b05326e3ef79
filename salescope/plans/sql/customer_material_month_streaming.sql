-- Customer x material x month sums over lines loaded before their sale month closed
-- (first day of the next month plus 7 days, UTC).
SELECT cliente_id, mes, material_id,
    CAST(SUM(hl) AS DECIMAL(28,6)) AS HL, CAST(SUM(caja_fisica) AS DECIMAL(28,6)) AS CF, CAST(SUM(caja_equivalente) AS DECIMAL(28,6)) AS CE,
    CAST(SUM(gsi) AS DECIMAL(28,6)) AS GSI, CAST(SUM(excise) AS DECIMAL(28,6)) AS EXCISE, CAST(SUM(descuento) AS DECIMAL(28,6)) AS DSCTO,
    CAST(SUM(nr) AS DECIMAL(28,6)) AS NR
FROM dm_venta a
WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' AND a.indicadores_comerciales = 1
  AND timezone('UTC', a.fecha_carga) < CAST(date_trunc('month', a.fecha_venta) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMP)
GROUP BY cliente_id, mes, material_id
