-- Sums of the other amount columns per month and gerencia.
SELECT strftime(a.fecha_venta, '%Y') AS ano, strftime(a.fecha_venta, '%m') AS mes, a.gerencia,
    CAST(SUM(porte) AS DECIMAL(28,6)) AS PORTE, CAST(SUM(vic) AS DECIMAL(28,6)) AS VIC, CAST(SUM(vlc) AS DECIMAL(28,6)) AS VLC,
    CAST(SUM(maco) AS DECIMAL(28,6)) AS MACO, CAST(SUM(subtotal) AS DECIMAL(28,6)) AS SUBTOTAL,
    CAST(SUM(valor_venta) AS DECIMAL(28,6)) AS VALOR_VENTA, CAST(SUM(valor_neto) AS DECIMAL(28,6)) AS VALOR_NETO,
    CAST(SUM(isc) AS DECIMAL(28,6)) AS ISC, CAST(SUM(igv) AS DECIMAL(28,6)) AS IGV, CAST(SUM(total) AS DECIMAL(28,6)) AS TOTAL
FROM dm_venta a
WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  AND a.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
  AND a.indicadores_comerciales = 1 AND a.direccion = 'PE Dir Centro Orient'
GROUP BY 1, 2, 3
