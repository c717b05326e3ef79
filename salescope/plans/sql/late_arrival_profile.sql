-- Lines of each sale month loaded more than one day after the sale (UTC load date).
WITH l AS (
    SELECT strftime(fecha_venta, '%Y%m') AS mes_venta, gsi,
        CAST(datediff('day', fecha_venta, CAST(timezone('UTC', fecha_carga) AS DATE)) AS INTEGER) AS dias
    FROM dm_venta
)
SELECT mes_venta, COUNT(*) AS lineas, COUNT(*) FILTER (WHERE dias > 1) AS tardias, MAX(dias) AS max_dias,
    CAST(SUM(gsi) FILTER (WHERE dias > 1) AS DECIMAL(28,6)) AS gsi_tardio
FROM l GROUP BY mes_venta
