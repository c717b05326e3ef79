-- Fact keys missing from each master.
SELECT 'dm_material' AS maestro, a.material_id AS clave, COUNT(*) AS lineas, CAST(SUM(a.gsi) AS DECIMAL(28,6)) AS gsi,
    MAX(a.fecha_venta) AS ultima_venta
FROM dm_venta a WHERE a.material_id NOT IN (SELECT material_id FROM dm_material WHERE material_id IS NOT NULL)
GROUP BY 1, 2
UNION ALL
SELECT 'dm_cliente', a.cliente_id, COUNT(*), CAST(SUM(a.gsi) AS DECIMAL(28,6)), MAX(a.fecha_venta)
FROM dm_venta a WHERE a.cliente_id NOT IN (SELECT cliente_id FROM dm_cliente WHERE cliente_id IS NOT NULL)
GROUP BY 1, 2
UNION ALL
SELECT 'revenue_maestro_sku', a.material_id, COUNT(*), CAST(SUM(a.gsi) AS DECIMAL(28,6)), MAX(a.fecha_venta)
FROM dm_venta a WHERE a.material_id NOT IN (SELECT sku FROM revenue_maestro_sku WHERE sku IS NOT NULL)
GROUP BY 1, 2
