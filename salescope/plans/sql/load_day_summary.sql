-- What each daily load (UTC date of the load time) brought.
SELECT CAST(timezone('UTC', fecha_carga) AS DATE) AS dia_carga, COUNT(*) AS lineas,
    COUNT(DISTINCT numero_documento_venta) AS documentos, MIN(fecha_venta) AS primera_venta,
    MAX(fecha_venta) AS ultima_venta, CAST(SUM(gsi) AS DECIMAL(28,6)) AS gsi
FROM dm_venta GROUP BY 1
