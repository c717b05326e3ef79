-- The fact after the re-extract replaces exactly the months its valid rows carry.
WITH replaced AS (SELECT DISTINCT mes FROM venta_extracto WHERE numero_documento_venta IS NOT NULL AND posicion_venta IS NOT NULL AND fecha_venta IS NOT NULL
      AND mes IS NOT NULL AND regexp_full_match(mes, '[0-9]{6}') AND mes = strftime(fecha_venta, '%Y%m'))
SELECT numero_documento_venta, posicion_venta, fecha_venta, mes, anomes, semana, semana_dia, cliente_id,
    material_id, clase_venta, agrupador, estado_venta, indicadores_comerciales, estratificacion, direccion, gerencia,
    direccion_historia, gerencia_historia, direccion_venta, gerencia_venta, unidad_negocio_revenue_1yp, hl,
    caja_fisica, caja_equivalente, gsi, excise, descuento, descuento_canal, descuento_promocion, descuento_combo,
    nr, ptr, ptc, porte, vic, vlc, maco, subtotal, valor_venta, valor_neto, isc, igv, total, fecha_carga FROM dm_venta WHERE mes IS NULL OR mes NOT IN (SELECT mes FROM replaced)
UNION ALL
SELECT numero_documento_venta, posicion_venta, fecha_venta, mes, anomes, semana, semana_dia, cliente_id,
    material_id, clase_venta, agrupador, estado_venta, indicadores_comerciales, estratificacion, direccion, gerencia,
    direccion_historia, gerencia_historia, direccion_venta, gerencia_venta, unidad_negocio_revenue_1yp, hl,
    caja_fisica, caja_equivalente, gsi, excise, descuento, descuento_canal, descuento_promocion, descuento_combo,
    nr, ptr, ptc, porte, vic, vlc, maco, subtotal, valor_venta, valor_neto, isc, igv, total, fecha_carga FROM venta_extracto WHERE numero_documento_venta IS NOT NULL AND posicion_venta IS NOT NULL AND fecha_venta IS NOT NULL
      AND mes IS NOT NULL AND regexp_full_match(mes, '[0-9]{6}') AND mes = strftime(fecha_venta, '%Y%m')
