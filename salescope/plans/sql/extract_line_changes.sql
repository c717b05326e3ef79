-- Document lines whose whole rows, or numbers of copies, differ between the fact and the re-extract's valid rows.
WITH valid AS (
    SELECT * EXCLUDE (id_carga) FROM venta_extracto
    WHERE numero_documento_venta IS NOT NULL AND posicion_venta IS NOT NULL AND regexp_full_match(mes, '[0-9]{6}') AND mes = strftime(fecha_venta, '%Y%m')
),
before AS (SELECT * FROM dm_venta WHERE mes IN (SELECT mes FROM valid)),
gone AS (FROM before EXCEPT FROM valid),
come AS (FROM valid EXCEPT FROM before),
restated AS (SELECT mes, numero_documento_venta, posicion_venta FROM gone UNION SELECT mes, numero_documento_venta, posicion_venta FROM come),
recopied AS (
    SELECT mes, numero_documento_venta, posicion_venta FROM (FROM before EXCEPT ALL FROM valid)
    UNION SELECT mes, numero_documento_venta, posicion_venta FROM (FROM valid EXCEPT ALL FROM before)
),
a AS (SELECT mes, numero_documento_venta, posicion_venta, COUNT(*) AS n, SUM(gsi) AS gsi, SUM(nr) AS nr FROM before GROUP BY ALL),
b AS (SELECT mes, numero_documento_venta, posicion_venta, COUNT(*) AS n, SUM(gsi) AS gsi, SUM(nr) AS nr FROM valid GROUP BY ALL)
SELECT mes, numero_documento_venta, posicion_venta,
    CASE WHEN a.n IS NULL THEN 'nueva' WHEN b.n IS NULL THEN 'eliminada'
        WHEN (mes, numero_documento_venta, posicion_venta) IN (SELECT (mes, numero_documento_venta, posicion_venta) FROM restated) THEN 'cambiada' ELSE 'copias' END AS cambio,
    COALESCE(a.n, 0) AS lineas_antes, COALESCE(b.n, 0) AS lineas_despues,
    CAST(a.gsi AS DECIMAL(28,6)) AS GSI_antes, CAST(b.gsi AS DECIMAL(28,6)) AS GSI_despues,
    CAST(a.nr AS DECIMAL(28,6)) AS NR_antes, CAST(b.nr AS DECIMAL(28,6)) AS NR_despues
FROM recopied LEFT JOIN a USING (mes, numero_documento_venta, posicion_venta) LEFT JOIN b USING (mes, numero_documento_venta, posicion_venta)
