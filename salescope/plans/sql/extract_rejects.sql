-- Re-extract rows failing validation with the first rule they break.
SELECT numero_documento_venta, posicion_venta, fecha_venta, mes, id_carga,
    CASE
        WHEN numero_documento_venta IS NULL OR posicion_venta IS NULL THEN 'missing_key'
        WHEN fecha_venta IS NULL THEN 'missing_fecha_venta'
        WHEN mes IS NULL THEN 'missing_mes'
        WHEN NOT regexp_full_match(mes, '[0-9]{6}') THEN 'bad_mes_format'
        WHEN mes <> strftime(fecha_venta, '%Y%m') THEN 'mes_not_sale_month'
    END AS reason
FROM venta_extracto
WHERE NOT (numero_documento_venta IS NOT NULL AND posicion_venta IS NOT NULL AND fecha_venta IS NOT NULL
      AND mes IS NOT NULL AND regexp_full_match(mes, '[0-9]{6}') AND mes = strftime(fecha_venta, '%Y%m'))
