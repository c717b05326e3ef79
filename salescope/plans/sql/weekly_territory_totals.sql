-- Weekly totals per at-sale territory using the stored week.
SELECT strftime(a.fecha_venta, '%Y') AS ano, a.semana, a.direccion, a.gerencia,
    COUNT(*) AS lineas, CAST(SUM(caja_fisica) AS DECIMAL(28,6)) AS CF, CAST(SUM(gsi) AS DECIMAL(28,6)) AS GSI,
    CAST(SUM(descuento) AS DECIMAL(28,6)) AS DSCTO, CAST(SUM(nr) AS DECIMAL(28,6)) AS NR
FROM dm_venta a
WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  AND a.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
  AND a.indicadores_comerciales = 1
GROUP BY 1, 2, 3, 4
