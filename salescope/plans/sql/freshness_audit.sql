-- Latest sale and load, judged as of the UTC date of the latest load, allowing one day.
WITH m AS (
    SELECT MAX(fecha_venta) AS ultima_venta, MAX(fecha_carga) AS ultima_carga,
        MAX(CAST(timezone('UTC', fecha_carga) AS DATE)) AS as_of
    FROM dm_venta
)
SELECT ultima_venta, ultima_carga, CAST(datediff('day', ultima_venta, as_of) AS INTEGER) AS lag_dias,
    datediff('day', ultima_venta, as_of) > 1 AS atrasado
FROM m
