-- Customer x material x month totals of the fact after the re-extract, and whether any whole line of the month now occurs more or less often.
WITH valid AS (
    SELECT * EXCLUDE (id_carga) FROM venta_extracto
    WHERE numero_documento_venta IS NOT NULL AND posicion_venta IS NOT NULL AND regexp_full_match(mes, '[0-9]{6}') AND mes = strftime(fecha_venta, '%Y%m')
),
replaced AS (SELECT DISTINCT mes FROM valid),
before AS (SELECT * FROM dm_venta WHERE mes IN (FROM replaced)),
loaded AS (SELECT * FROM dm_venta WHERE mes IS NULL OR mes NOT IN (FROM replaced) UNION ALL BY NAME SELECT * FROM valid),
changed AS (SELECT mes FROM (FROM before EXCEPT ALL FROM valid) UNION SELECT mes FROM (FROM valid EXCEPT ALL FROM before))
SELECT cliente_id, material_id, mes,
    CAST(SUM(hl) AS DECIMAL(28,6)) AS HL, CAST(SUM(caja_fisica) AS DECIMAL(28,6)) AS CF, CAST(SUM(caja_equivalente) AS DECIMAL(28,6)) AS CE,
    CAST(SUM(gsi) AS DECIMAL(28,6)) AS GSI, CAST(SUM(excise) AS DECIMAL(28,6)) AS EXCISE, CAST(SUM(descuento) AS DECIMAL(28,6)) AS DSCTO,
    CAST(SUM(nr) AS DECIMAL(28,6)) AS NR, COALESCE(mes IN (FROM changed), false) AS mes_cambiado
FROM loaded
WHERE fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' AND indicadores_comerciales = 1
GROUP BY cliente_id, material_id, mes
