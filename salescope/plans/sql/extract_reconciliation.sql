-- Months the re-extract would replace: the fact now beside the extract.
WITH e AS (
    SELECT mes, COUNT(*) AS lineas_nuevas, CAST(SUM(gsi) AS DECIMAL(28,6)) AS GSI_nuevo, CAST(SUM(nr) AS DECIMAL(28,6)) AS NR_nuevo
    FROM venta_extracto WHERE numero_documento_venta IS NOT NULL AND posicion_venta IS NOT NULL AND fecha_venta IS NOT NULL
      AND mes IS NOT NULL AND regexp_full_match(mes, '[0-9]{6}') AND mes = strftime(fecha_venta, '%Y%m') GROUP BY mes
), f AS (
    SELECT mes, COUNT(*) AS lineas_actual, CAST(SUM(gsi) AS DECIMAL(28,6)) AS GSI_actual, CAST(SUM(nr) AS DECIMAL(28,6)) AS NR_actual
    FROM dm_venta GROUP BY mes
)
SELECT e.mes, COALESCE(f.lineas_actual, 0) AS lineas_actual, e.lineas_nuevas, f.GSI_actual, e.GSI_nuevo,
    f.NR_actual, e.NR_nuevo
FROM e LEFT JOIN f ON f.mes = e.mes
