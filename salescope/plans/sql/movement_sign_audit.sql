-- Lines whose signs or document type contradict their movement type.
WITH p AS (
    SELECT 'venta_negativa' AS problema, gsi FROM dm_venta
    WHERE agrupador = 'Venta' AND (caja_fisica < 0 OR gsi < 0)
    UNION ALL
    SELECT 'nota_credito_positiva', gsi FROM dm_venta
    WHERE agrupador = 'Nota De Crédito' AND (caja_fisica > 0 OR gsi > 0)
    UNION ALL
    SELECT 'clase_sin_nota', gsi FROM dm_venta
    WHERE clase_venta IN ('ZPD1', 'ZPD3', 'ZPD5', 'ZPD6', 'BKNC', 'ZPDF', 'ZPDB')
      AND agrupador IS DISTINCT FROM 'Nota De Crédito'
)
SELECT problema, COUNT(*) AS lineas, CAST(SUM(gsi) AS DECIMAL(28,6)) AS gsi FROM p GROUP BY problema
