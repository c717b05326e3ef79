-- Official-KPI lines beside the excluded ones (NULL flag included), per month.
SELECT strftime(a.fecha_venta, '%Y') AS ano, strftime(a.fecha_venta, '%m') AS mes,
    CASE WHEN a.indicadores_comerciales = 1 THEN 'official' ELSE 'excluded' END AS kpi_status,
    COUNT(*) AS lineas, CAST(SUM(caja_fisica) AS DECIMAL(28,6)) AS CF, CAST(SUM(gsi) AS DECIMAL(28,6)) AS GSI,
    CAST(SUM(descuento) AS DECIMAL(28,6)) AS DSCTO, CAST(SUM(nr) AS DECIMAL(28,6)) AS NR
FROM dm_venta a
WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  AND a.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
  AND a.direccion = 'PE Dir Centro Orient'
GROUP BY 1, 2, 3
