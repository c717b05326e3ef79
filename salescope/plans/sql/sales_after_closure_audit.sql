-- Customers billed after the closing date of their current master row.
WITH cur AS (SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cliente_id
        ORDER BY mes DESC, centro DESC NULLS LAST, unidad_negocio_revenue_volumen_meta DESC NULLS LAST,
                 gerencia DESC NULLS LAST, direccion DESC NULLS LAST) AS rn
    FROM dm_cliente) WHERE rn = 1)
SELECT a.cliente_id, c.fecha_baja, COUNT(*) AS lineas, CAST(SUM(a.gsi) AS DECIMAL(28,6)) AS gsi, MAX(a.fecha_venta) AS ultima_venta
FROM dm_venta a JOIN cur c ON c.cliente_id = a.cliente_id
WHERE c.fecha_baja IS NOT NULL AND a.fecha_venta > c.fecha_baja
GROUP BY 1, 2
