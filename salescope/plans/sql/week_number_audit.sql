-- Stored ISO week and weekday against the sale date, per stored month.
SELECT mes, COUNT(*) AS lineas,
    COUNT(*) FILTER (WHERE semana IS DISTINCT FROM week(fecha_venta)) AS semana_distinta,
    COUNT(*) FILTER (WHERE semana_dia IS DISTINCT FROM isodow(fecha_venta)) AS dia_distinto,
    COUNT(*) FILTER (WHERE semana IS DISTINCT FROM week(fecha_venta) AND month(fecha_venta) = 1
                       AND week(fecha_venta) >= 52) AS semana_iso_anterior
FROM dm_venta GROUP BY mes
