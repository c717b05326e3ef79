-- Volume and net revenue per SKU-master brand and month, 2026 beside 2025.
WITH l AS (
    SELECT d.marca, strftime(a.fecha_venta, '%m') AS mes, year(a.fecha_venta) AS y, a.hl, a.nr
    FROM dm_venta a LEFT JOIN revenue_maestro_sku d ON d.sku = a.material_id
    WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
      AND a.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
      AND a.indicadores_comerciales = 1 AND a.direccion = 'PE Dir Centro Orient'
), t AS (
    SELECT marca, mes,
        CAST(SUM(CASE WHEN y = 2026 THEN hl END) AS DECIMAL(28,6)) AS HL_actual,
        CAST(SUM(CASE WHEN y = 2025 THEN hl END) AS DECIMAL(28,6)) AS HL_anterior,
        CAST(SUM(CASE WHEN y = 2026 THEN nr END) AS DECIMAL(28,6)) AS NR_actual,
        CAST(SUM(CASE WHEN y = 2025 THEN nr END) AS DECIMAL(28,6)) AS NR_anterior
    FROM l GROUP BY 1, 2
)
SELECT *, CAST(HL_actual AS DOUBLE) / NULLIF(CAST(HL_anterior AS DOUBLE), 0) - 1 AS var_hl FROM t
