-- Monthly totals per document class of the SAP document type.
SELECT strftime(a.fecha_venta, '%Y') AS ano, strftime(a.fecha_venta, '%m') AS mes,
    CASE
        WHEN clase_venta = 'ZPP1' THEN 'presale'
        WHEN clase_venta = 'ZPP3' THEN 'sales_order'
        WHEN clase_venta IN ('ZPO1', 'ZPO3') THEN 'gift'
        WHEN clase_venta = 'ZPO6' THEN 'presale_exchange'
        WHEN clase_venta = 'ZPO7' THEN 'sale_exchange'
        WHEN clase_venta IN ('ZPPV', 'ZPOB') THEN 'office_order'
        WHEN clase_venta = 'ZPP5' THEN 'edi'
        WHEN clase_venta IN ('ZPD1', 'ZPD3', 'ZPD5', 'ZPD6', 'BKNC', 'ZPDF', 'ZPDB') THEN 'credit_note'
        ELSE 'unknown'
    END AS document_class,
    COUNT(*) AS lineas, CAST(SUM(caja_fisica) AS DECIMAL(28,6)) AS CF, CAST(SUM(gsi) AS DECIMAL(28,6)) AS GSI,
    CAST(SUM(descuento) AS DECIMAL(28,6)) AS DSCTO, CAST(SUM(nr) AS DECIMAL(28,6)) AS NR
FROM dm_venta a
WHERE a.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  AND a.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas')
  AND a.indicadores_comerciales = 1 AND a.direccion = 'PE Dir Centro Orient'
GROUP BY 1, 2, 3
