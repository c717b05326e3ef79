-- Frequencies of the fact's classification values and whether each is documented.
WITH v AS (
    SELECT 'estado_venta' AS columna, estado_venta AS valor FROM dm_venta
    UNION ALL SELECT 'agrupador', agrupador FROM dm_venta
    UNION ALL SELECT 'clase_venta', clase_venta FROM dm_venta
    UNION ALL SELECT 'estratificacion', estratificacion FROM dm_venta
)
SELECT columna, valor, COUNT(*) AS lineas,
    COALESCE(
        (columna = 'agrupador' AND valor IN ('Venta', 'Nota De Crédito'))
        OR (columna = 'estratificacion' AND valor IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas'))
        OR (columna = 'clase_venta' AND valor IN ('ZPP1', 'ZPP3', 'ZPO1', 'ZPO3', 'ZPO6', 'ZPO7', 'ZPPV', 'ZPOB', 'ZPP5',
                                                   'ZPD1', 'ZPD3', 'ZPD5', 'ZPD6', 'BKNC', 'ZPDF', 'ZPDB')),
        false) AS documentado
FROM v GROUP BY columna, valor
