-- Monthly totals per territory pair of each customer's current master row.
WITH cur AS (SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cliente_id
        ORDER BY mes DESC, centro DESC NULLS LAST, unidad_negocio_revenue_volumen_meta DESC NULLS LAST,
                 gerencia DESC NULLS LAST, direccion DESC NULLS LAST) AS rn
    FROM dm_cliente) WHERE rn = 1)
SELECT strftime(a.fecha_venta, '%Y') AS ano, strftime(a.fecha_venta, '%m') AS mes, c.direccion, c.gerencia,
    COUNT(*) AS lineas, CAST(SUM(a.caja_fisica) AS DECIMAL(28,6)) AS CF, CAST(SUM(a.gsi) AS DECIMAL(28,6)) AS GSI,
    CAST(SUM(a.descuento) AS DECIMAL(28,6)) AS DSCTO, CAST(SUM(a.nr) AS DECIMAL(28,6)) AS NR
FROM dm_venta a LEFT JOIN cur c ON c.cliente_id = a.cliente_id
WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  AND a.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
  AND a.indicadores_comerciales = 1
GROUP BY 1, 2, 3, 4
