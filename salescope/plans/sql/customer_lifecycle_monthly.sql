-- Customers won, kept, recovered and lost each month, found by looking each customer's months up.
WITH active AS (
    SELECT cliente_id, date_trunc('month', fecha_venta)::DATE AS m, SUM(nr) AS nr
    FROM dm_venta
    WHERE fecha_venta < DATE '2027-01-01' AND agrupador = 'Venta' AND direccion = 'PE Dir Centro Orient'
      AND estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas') AND indicadores_comerciales = 1 AND cliente_id IS NOT NULL
    GROUP BY ALL),
state AS (
    SELECT m, nr, CASE
        WHEN NOT EXISTS (FROM active p WHERE p.cliente_id = a.cliente_id AND p.m < a.m) THEN 'nuevo'
        WHEN EXISTS (FROM active p WHERE p.cliente_id = a.cliente_id AND p.m = a.m - INTERVAL 1 MONTH) THEN 'retenido'
        ELSE 'recuperado' END AS situacion
    FROM active a
    UNION ALL
    SELECT (m + INTERVAL 1 MONTH)::DATE, nr, 'perdido' FROM active a
    WHERE NOT EXISTS (FROM active p WHERE p.cliente_id = a.cliente_id AND p.m = a.m + INTERVAL 1 MONTH))
SELECT strftime(m, '%Y') AS ano, strftime(m, '%m') AS mes, situacion, COUNT(*) AS clientes, CAST(SUM(nr) AS DECIMAL(28,6)) AS NR
FROM state WHERE year(m) IN (2025, 2026) GROUP BY ALL
