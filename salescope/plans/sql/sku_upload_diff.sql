-- The upload against the current SKU master, SKU by SKU.
WITH u AS (SELECT CAST(trim(sku) AS BIGINT) AS sku, categoria, segmento, marca, marca_gpa, rol, envase, capacidad, pack, agrupador_sku, agrupador_tipo,
    agrupador_tipo_2_0, agrupador_c_nc, price_segment_obppc, premium_inno, kpi_premium, ms_ss, innovacion,
    innovation, innovation_1, innovation_2, delivery FROM sku_carga WHERE sku IS NOT NULL AND regexp_full_match(trim(sku), '[0-9]{1,18}')),
m AS (SELECT sku, categoria, segmento, marca, marca_gpa, rol, envase, capacidad, pack, agrupador_sku, agrupador_tipo,
    agrupador_tipo_2_0, agrupador_c_nc, price_segment_obppc, premium_inno, kpi_premium, ms_ss, innovacion,
    innovation, innovation_1, innovation_2, delivery FROM revenue_maestro_sku),
diff AS (
    (SELECT * FROM u EXCEPT SELECT * FROM m) UNION (SELECT * FROM m EXCEPT SELECT * FROM u)
),
nu AS (SELECT sku, COUNT(*) AS n FROM u GROUP BY sku),
nm AS (SELECT sku, COUNT(*) AS n FROM m GROUP BY sku),
s AS (SELECT sku FROM nu UNION SELECT sku FROM nm)
SELECT s.sku,
    CASE WHEN nm.n IS NULL THEN 'added' WHEN nu.n IS NULL THEN 'removed'
         WHEN s.sku IN (SELECT sku FROM diff) THEN 'changed' ELSE 'same' END AS status,
    COALESCE(nu.n, 0) AS n_upload, COALESCE(nm.n, 0) AS n_master
FROM s LEFT JOIN nu ON nu.sku = s.sku LEFT JOIN nm ON nm.sku = s.sku
