-- Mean month of the two years before October 2026, moved by half the common season.
WITH line AS (
    SELECT gerencia, estratificacion, date_trunc('month', fecha_venta)::DATE AS m, COALESCE(hl, 0) AS hl
    FROM dm_venta
    WHERE direccion = 'PE Dir Centro Orient' AND indicadores_comerciales = 1
      AND estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')),
past AS (SELECT * FROM line WHERE m < DATE '2026-10-01'),
recent AS (SELECT * FROM past WHERE m >= DATE '2024-10-01'),
history AS (SELECT least(24, date_diff('month', MIN(m), DATE '2026-10-01')) AS months FROM past),
target AS (SELECT unnest([DATE '2026-10-01', DATE '2026-11-01', DATE '2026-12-01']) AS t),
season AS (
    SELECT t, CASE WHEN (SELECT months FROM history) = 24 AND (SELECT SUM(hl) FROM recent) > 0
        THEN 12 * COALESCE(SUM(hl), 0)::DOUBLE / (SELECT SUM(hl) FROM recent)::DOUBLE ELSE 1 END AS s
    FROM target LEFT JOIN recent ON month(m) = month(t)
    GROUP BY t),
pair AS (SELECT DISTINCT gerencia, estratificacion FROM past),
volume AS (
    SELECT p.gerencia, p.estratificacion, t, s,
        COALESCE(SUM(hl) FILTER (m >= DATE '2024-10-01' AND m < DATE '2026-10-01'), 0)::DOUBLE AS total,
        COALESCE(SUM(hl) FILTER (m = t), 0)::DECIMAL(28,6) AS HL_real,
        COALESCE(SUM(hl) FILTER (m = t - INTERVAL 1 YEAR), 0)::DECIMAL(28,6) AS HL_anterior
    FROM pair p CROSS JOIN season
    JOIN line l ON l.gerencia IS NOT DISTINCT FROM p.gerencia AND l.estratificacion = p.estratificacion
    GROUP BY ALL)
SELECT gerencia, estratificacion, strftime(t, '%Y%m') AS mes,
    total / (SELECT months FROM history) * (1 + s) / 2 AS HL_previsto, HL_real, HL_anterior
FROM volume
