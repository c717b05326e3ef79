-- Sums and prices by channel and sub-channel of each customer's current master row.
WITH cur AS (SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cliente_id
        ORDER BY mes DESC, centro DESC NULLS LAST, unidad_negocio_revenue_volumen_meta DESC NULLS LAST,
                 gerencia DESC NULLS LAST, direccion DESC NULLS LAST) AS rn
    FROM dm_cliente) WHERE rn = 1),
t AS (
    SELECT c.canal, c.subcanal,
        CAST(SUM(a.hl) AS DECIMAL(28,6)) AS HL, CAST(SUM(a.caja_fisica) AS DECIMAL(28,6)) AS CF,
        CAST(SUM(a.caja_equivalente) AS DECIMAL(28,6)) AS CE, CAST(SUM(a.gsi) AS DECIMAL(28,6)) AS GSI,
        CAST(SUM(a.excise) AS DECIMAL(28,6)) AS EXCISE, CAST(SUM(a.descuento) AS DECIMAL(28,6)) AS DSCTO,
        CAST(SUM(a.nr) AS DECIMAL(28,6)) AS NR
    FROM dm_venta a LEFT JOIN cur c ON c.cliente_id = a.cliente_id
    WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  AND a.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
  AND a.indicadores_comerciales = 1 AND a.direccion = 'PE Dir Centro Orient'
    GROUP BY 1, 2
)
SELECT *,
    CAST(GSI AS DOUBLE) / NULLIF(CAST(CF AS DOUBLE), 0) AS PTR_Base,
    CAST(DSCTO AS DOUBLE) / NULLIF(CAST(CF AS DOUBLE), 0) AS Dscto_CF,
    CAST(GSI AS DOUBLE) / NULLIF(CAST(CF AS DOUBLE), 0) + CAST(DSCTO AS DOUBLE) / NULLIF(CAST(CF AS DOUBLE), 0) AS PTR_Final
FROM t
