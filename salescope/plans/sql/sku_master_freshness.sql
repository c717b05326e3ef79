-- Classified and unclassified products by creation month, with the sales of the unclassified ones.
WITH product AS (
    SELECT material_id, strftime(MIN(fecha_creacion), '%Y%m') AS mes_alta,
        material_id IN (SELECT sku FROM revenue_maestro_sku WHERE sku IS NOT NULL) AS known
    FROM dm_material WHERE material_id IS NOT NULL GROUP BY material_id)
SELECT mes_alta, COUNT(DISTINCT p.material_id) AS productos, COUNT(DISTINCT p.material_id) FILTER (known) AS clasificados,
    COUNT(DISTINCT v.material_id) FILTER (NOT known) AS vendidos_sin_clasificar,
    CAST(SUM(gsi) FILTER (NOT known) AS DECIMAL(28,6)) AS gsi_sin_clasificar, MAX(fecha_venta) FILTER (NOT known) AS ultima_venta
FROM product p LEFT JOIN dm_venta v ON v.material_id = p.material_id GROUP BY mes_alta
