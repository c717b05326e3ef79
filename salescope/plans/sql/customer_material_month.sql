-- Sums per customer, material and stored month over the period and the KPI flag.
SELECT cliente_id, material_id, mes,
    CAST(SUM(hl) AS DECIMAL(28,6)) AS HL, CAST(SUM(caja_fisica) AS DECIMAL(28,6)) AS CF, CAST(SUM(caja_equivalente) AS DECIMAL(28,6)) AS CE,
    CAST(SUM(gsi) AS DECIMAL(28,6)) AS GSI, CAST(SUM(excise) AS DECIMAL(28,6)) AS EXCISE, CAST(SUM(descuento) AS DECIMAL(28,6)) AS DSCTO,
    CAST(SUM(nr) AS DECIMAL(28,6)) AS NR
FROM dm_venta a
WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' AND a.indicadores_comerciales = 1
GROUP BY cliente_id, material_id, mes
