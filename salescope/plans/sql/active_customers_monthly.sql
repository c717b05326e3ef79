-- Distinct buying customers per month and gerencia.
SELECT strftime(a.fecha_venta, '%Y') AS ano, strftime(a.fecha_venta, '%m') AS mes, a.gerencia,
    COUNT(DISTINCT a.cliente_id) AS clientes
FROM dm_venta a
WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  AND a.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
  AND a.indicadores_comerciales = 1 AND a.direccion = 'PE Dir Centro Orient' AND a.agrupador = 'Venta'
GROUP BY 1, 2, 3
