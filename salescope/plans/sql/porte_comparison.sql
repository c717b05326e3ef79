-- Porte per case beside the final price per case, per month and material.
WITH t AS (
    SELECT strftime(a.fecha_venta, '%Y') AS ano, strftime(a.fecha_venta, '%m') AS mes, a.material_id,
        CAST(SUM(caja_fisica) AS DECIMAL(28,6)) AS CF, CAST(SUM(gsi) AS DECIMAL(28,6)) AS GSI,
        CAST(SUM(descuento) AS DECIMAL(28,6)) AS DSCTO, CAST(SUM(porte) AS DECIMAL(28,6)) AS PORTE
    FROM dm_venta a WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  AND a.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
  AND a.indicadores_comerciales = 1 AND a.direccion = 'PE Dir Centro Orient' GROUP BY 1, 2, 3
), p AS (
    SELECT *,
        CAST(GSI AS DOUBLE) / NULLIF(CAST(CF AS DOUBLE), 0) + CAST(DSCTO AS DOUBLE) / NULLIF(CAST(CF AS DOUBLE), 0) AS PTR_Final,
        CAST(PORTE AS DOUBLE) / NULLIF(CAST(CF AS DOUBLE), 0) AS porte_cf
    FROM t
)
SELECT *, porte_cf - PTR_Final AS diferencia FROM p
