-- Pairs of products on one sales document, and their lift over independent purchases.
WITH basket AS (
    SELECT DISTINCT numero_documento_venta AS d, material_id AS m
    FROM dm_venta
    WHERE fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' AND direccion = 'PE Dir Centro Orient'
      AND estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
      AND indicadores_comerciales = 1 AND agrupador = 'Venta'),
single AS (SELECT m, COUNT(*) AS n FROM basket GROUP BY m),
pair AS (
    SELECT a.m AS material_a, b.m AS material_b, COUNT(*) AS documentos
    FROM basket a JOIN basket b ON a.d = b.d AND a.m < b.m
    GROUP BY ALL)
SELECT material_a, material_b, documentos, a.n AS documentos_a, b.n AS documentos_b,
    documentos::DOUBLE * (SELECT COUNT(DISTINCT d) FROM basket) / (a.n::DOUBLE * b.n) AS lift
FROM pair JOIN single a ON a.m = material_a JOIN single b ON b.m = material_b
