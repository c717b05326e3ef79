-- Scoped volume and net revenue of SKUs the upload adds, drops or reclassifies.
WITH u AS (SELECT CAST(trim(sku) AS BIGINT) AS sku, categoria, segmento, marca, marca_gpa, rol, envase, capacidad, pack, agrupador_sku, agrupador_tipo,
    agrupador_tipo_2_0, agrupador_c_nc, price_segment_obppc, premium_inno, kpi_premium, ms_ss, innovacion,
    innovation, innovation_1, innovation_2, delivery FROM sku_carga WHERE sku IS NOT NULL AND regexp_full_match(trim(sku), '[0-9]{1,18}')),
m AS (SELECT sku, categoria, segmento, marca, marca_gpa, rol, envase, capacidad, pack, agrupador_sku, agrupador_tipo,
    agrupador_tipo_2_0, agrupador_c_nc, price_segment_obppc, premium_inno, kpi_premium, ms_ss, innovacion,
    innovation, innovation_1, innovation_2, delivery FROM revenue_maestro_sku),
diff AS (
    (SELECT * FROM u EXCEPT SELECT * FROM m) UNION (SELECT * FROM m EXCEPT SELECT * FROM u)
),
nu AS (SELECT DISTINCT sku FROM u),
nm AS (SELECT DISTINCT sku FROM m),
st AS (
    SELECT s.sku,
        CASE WHEN nm.sku IS NULL THEN 'added' WHEN nu.sku IS NULL THEN 'removed'
             WHEN s.sku IN (SELECT sku FROM diff) THEN 'changed' ELSE 'same' END AS status
    FROM (SELECT sku FROM nu UNION SELECT sku FROM nm) s
    LEFT JOIN nu ON nu.sku = s.sku LEFT JOIN nm ON nm.sku = s.sku
)
SELECT st.sku, st.status, COUNT(a.material_id) AS lineas, CAST(SUM(a.hl) AS DECIMAL(28,6)) AS HL, CAST(SUM(a.nr) AS DECIMAL(28,6)) AS NR
FROM st LEFT JOIN (SELECT * FROM dm_venta a WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  AND a.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
  AND a.indicadores_comerciales = 1 AND a.direccion = 'PE Dir Centro Orient') a ON a.material_id = st.sku
WHERE st.status IN ('changed', 'added', 'removed')
GROUP BY st.sku, st.status
