-- Distinct customer x material x stored month tuples of the scoped lines.
SELECT COUNT(*) AS total_filas FROM (SELECT DISTINCT a.cliente_id, a.material_id, a.mes FROM dm_venta a WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  AND a.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
  AND a.indicadores_comerciales = 1 AND a.direccion = 'PE Dir Centro Orient')
