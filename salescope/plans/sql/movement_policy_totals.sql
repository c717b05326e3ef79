-- Monthly totals under the all, sales and net movement policies.
WITH s AS (SELECT * FROM dm_venta a WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  AND a.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
  AND a.indicadores_comerciales = 1 AND a.direccion = 'PE Dir Centro Orient'),
p AS (
    SELECT 'all' AS policy, * FROM s
    UNION ALL SELECT 'sales', * FROM s WHERE agrupador = 'Venta'
    UNION ALL SELECT 'net', * FROM s WHERE agrupador IN ('Venta', 'Nota De Crédito')
)
SELECT policy, strftime(fecha_venta, '%Y') AS ano, strftime(fecha_venta, '%m') AS mes, COUNT(*) AS lineas,
    CAST(SUM(caja_fisica) AS DECIMAL(28,6)) AS CF, CAST(SUM(gsi) AS DECIMAL(28,6)) AS GSI,
    CAST(SUM(descuento) AS DECIMAL(28,6)) AS DSCTO, CAST(SUM(nr) AS DECIMAL(28,6)) AS NR
FROM p
GROUP BY 1, 2, 3
