-- Brand, pack and category disagreements between the material and revenue-SKU masters.
WITH p AS (
    SELECT m.material_id, 'marca' AS atributo, m.marca AS valor_material, s.marca AS valor_sku
    FROM dm_material m JOIN revenue_maestro_sku s ON s.sku = m.material_id
    UNION ALL
    SELECT m.material_id, 'pack', m.pack, s.pack FROM dm_material m JOIN revenue_maestro_sku s ON s.sku = m.material_id
    UNION ALL
    SELECT m.material_id, 'categoria', m.estratificacion, s.categoria FROM dm_material m JOIN revenue_maestro_sku s ON s.sku = m.material_id
)
SELECT DISTINCT material_id, atributo, valor_material, valor_sku,
    COALESCE(valor_material IS NOT NULL AND valor_sku IS NOT NULL
             AND lower(trim(valor_material)) = lower(trim(valor_sku)), false) AS solo_formato
FROM p WHERE valor_material IS DISTINCT FROM valor_sku
