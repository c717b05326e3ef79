-- Lines breaking nr = gsi + excise + descuento per stored month (tolerance 0.01).
SELECT mes, COUNT(*) AS lineas,
    COUNT(*) FILTER (WHERE nr IS NULL OR gsi IS NULL OR excise IS NULL OR descuento IS NULL) AS no_verificables,
    COUNT(*) FILTER (WHERE nr IS NOT NULL AND gsi IS NOT NULL AND excise IS NOT NULL AND descuento IS NOT NULL
                       AND abs(nr - (gsi + excise + descuento)) > 0.01) AS descuadradas,
    CAST(SUM(nr - (gsi + excise + descuento)) AS DECIMAL(28,6)) AS brecha
FROM dm_venta GROUP BY mes
