-- Share of each gerencia's buying customers that bought each brand, per month.
WITH purchase AS (
    SELECT strftime(fecha_venta, '%Y') AS ano, strftime(fecha_venta, '%m') AS mes, gerencia, cliente_id, material_id
    FROM dm_venta
    WHERE year(fecha_venta) IN (2025, 2026) AND agrupador = 'Venta' AND direccion = 'PE Dir Centro Orient'
      AND estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas') AND indicadores_comerciales = 1),
buyers AS (SELECT ano, mes, gerencia, COUNT(DISTINCT cliente_id) AS clientes_total FROM purchase GROUP BY ALL),
brand AS (
    SELECT ano, mes, gerencia, marca, COUNT(DISTINCT cliente_id) AS clientes
    FROM purchase LEFT JOIN revenue_maestro_sku ON sku = material_id GROUP BY ALL)
SELECT brand.*, clientes_total, clientes / clientes_total AS cobertura
FROM brand JOIN buyers ON brand.ano = buyers.ano AND brand.mes = buyers.mes
    AND brand.gerencia IS NOT DISTINCT FROM buyers.gerencia
