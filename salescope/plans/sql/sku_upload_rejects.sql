-- Upload rows whose sku cannot be used.
SELECT numero_fila, sku AS sku_raw,
    CASE WHEN sku IS NULL OR trim(sku) = '' THEN 'blank_sku' ELSE 'non_numeric_sku' END AS reason
FROM sku_carga WHERE NOT (sku IS NOT NULL AND regexp_full_match(trim(sku), '[0-9]{1,18}'))
