-- Discount parts and the unexplained rest per month and gerencia.
SELECT strftime(a.fecha_venta, '%Y') AS ano, strftime(a.fecha_venta, '%m') AS mes, a.gerencia,
    CAST(SUM(descuento) AS DECIMAL(28,6)) AS DSCTO,
    CAST(SUM(descuento_canal) AS DECIMAL(28,6)) AS CANAL,
    CAST(SUM(descuento_promocion) AS DECIMAL(28,6)) AS PROMO,
    CAST(SUM(descuento_combo) AS DECIMAL(28,6)) AS COMBO,
    CAST(SUM(CASE WHEN descuento IS NOT NULL THEN descuento - COALESCE(descuento_canal, 0)
        - COALESCE(descuento_promocion, 0) - COALESCE(descuento_combo, 0) END) AS DECIMAL(28,6)) AS RESTO
FROM dm_venta a
WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  AND a.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
  AND a.indicadores_comerciales = 1 AND a.direccion = 'PE Dir Centro Orient'
GROUP BY 1, 2, 3
