-- Values that are no label of their column, each with the only label within two edits, if there is one.
WITH labels(columna, etiqueta) AS (
    SELECT 'agrupador', unnest(['Venta', 'Nota De Crédito'])
    UNION ALL SELECT 'estratificacion', unnest(['Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas'])
    UNION ALL SELECT 'clase_venta', unnest(['ZPP1', 'ZPP3', 'ZPO1', 'ZPO3', 'ZPO6', 'ZPO7', 'ZPPV', 'ZPOB', 'ZPP5',
                                            'ZPD1', 'ZPD3', 'ZPD5', 'ZPD6', 'BKNC', 'ZPDF', 'ZPDB'])
    UNION ALL SELECT 'direccion', 'PE Dir Centro Orient'
),
found AS (
    SELECT columna, valor, COUNT(*) AS lineas, CAST(SUM(gsi) AS DECIMAL(28,6)) AS gsi
    FROM (UNPIVOT (SELECT agrupador, estratificacion, clase_venta, direccion, gsi FROM dm_venta)
          ON agrupador, estratificacion, clase_venta, direccion INTO NAME columna VALUE valor)
    GROUP BY ALL
),
near AS (
    SELECT f.*, etiqueta, levenshtein(lower(strip_accents(trim(valor))), lower(strip_accents(etiqueta))) AS d
    FROM found f JOIN labels USING (columna)
    WHERE (columna, valor) NOT IN (SELECT (columna, etiqueta) FROM labels)
),
best AS (SELECT *, MIN(d) OVER w AS distancia FROM near WINDOW w AS (PARTITION BY columna, valor))
SELECT columna, valor, CASE WHEN COUNT(*) = 1 AND distancia <= 2 THEN MIN(etiqueta) END AS etiqueta, CAST(distancia AS INTEGER) AS distancia, lineas, gsi
FROM best WHERE d = distancia GROUP BY columna, valor, distancia, lineas, gsi
