-- Stored month keys against the sale month and anomes.
SELECT mes, COUNT(*) AS lineas,
    COUNT(*) FILTER (WHERE mes IS DISTINCT FROM strftime(fecha_venta, '%Y%m')) AS otro_mes,
    COUNT(*) FILTER (WHERE anomes IS NULL OR mes IS NULL OR NOT regexp_full_match(mes, '[0-9]{6}')
                       OR anomes <> TRY_CAST(mes AS INTEGER)) AS anomes_distinto
FROM dm_venta GROUP BY mes
