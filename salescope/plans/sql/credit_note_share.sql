-- Share of gross sales reversed by credit notes per month and gerencia, every territory.
WITH t AS (
    SELECT strftime(a.fecha_venta, '%Y') AS ano, strftime(a.fecha_venta, '%m') AS mes, a.gerencia,
        CAST(SUM(CASE WHEN agrupador = 'Venta' THEN gsi END) AS DECIMAL(28,6)) AS GSI_venta,
        CAST(SUM(CASE WHEN agrupador = 'Nota De Crédito' THEN gsi END) AS DECIMAL(28,6)) AS GSI_nc
    FROM dm_venta a WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  AND a.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
  AND a.indicadores_comerciales = 1 GROUP BY 1, 2, 3
)
SELECT *, -CAST(GSI_nc AS DOUBLE) / NULLIF(CAST(GSI_venta AS DOUBLE), 0) AS share FROM t
