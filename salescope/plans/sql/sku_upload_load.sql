-- Valid upload rows as a typed SKU master.
SELECT numero_fila, CAST(trim(sku) AS BIGINT) AS sku, categoria, segmento, marca, marca_gpa, rol, envase, capacidad, pack, agrupador_sku, agrupador_tipo,
    agrupador_tipo_2_0, agrupador_c_nc, price_segment_obppc, premium_inno, kpi_premium, ms_ss, innovacion,
    innovation, innovation_1, innovation_2, delivery
FROM sku_carga WHERE sku IS NOT NULL AND regexp_full_match(trim(sku), '[0-9]{1,18}')
