-- The newest date up to 2027-01-11 in each date column, and how many rows are dated later.
WITH dates AS (
    SELECT 'dm_venta' AS tabla, 'fecha_venta' AS columna, fecha_venta AS fecha FROM dm_venta
    UNION ALL SELECT 'dm_venta', 'fecha_carga', CAST(fecha_carga AT TIME ZONE 'UTC' AS DATE) FROM dm_venta
    UNION ALL SELECT 'dm_cliente', 'fecha_alta', fecha_alta FROM dm_cliente
    UNION ALL SELECT 'dm_material', 'fecha_creacion', fecha_creacion FROM dm_material
    UNION ALL SELECT 'venta_extracto', 'fecha_carga', CAST(fecha_carga AT TIME ZONE 'UTC' AS DATE) FROM venta_extracto
),
latest AS (
    SELECT tabla, columna, MAX(fecha) FILTER (fecha <= DATE '2027-01-11') AS ultima_fecha, COUNT(*) FILTER (fecha > DATE '2027-01-11') AS futuras
    FROM dates GROUP BY ALL
)
SELECT tabla, columna, ultima_fecha, CAST(DATE '2027-01-11' - ultima_fecha AS INTEGER) AS lag_dias,
    COALESCE(DATE '2027-01-11' - ultima_fecha > 1, true) AS atrasado, futuras
FROM latest
