-- Spread of the customers' final prices per case, per month and material.
WITH price AS (
    SELECT strftime(fecha_venta, '%Y') AS ano, strftime(fecha_venta, '%m') AS mes, material_id,
        SUM(gsi)::DOUBLE / SUM(caja_fisica)::DOUBLE + SUM(descuento)::DOUBLE / SUM(caja_fisica)::DOUBLE AS p
    FROM dm_venta
    WHERE year(fecha_venta) IN (2025, 2026) AND agrupador = 'Venta' AND direccion = 'PE Dir Centro Orient'
      AND estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas') AND indicadores_comerciales = 1
    GROUP BY 1, 2, 3, cliente_id HAVING SUM(caja_fisica) > 0)
SELECT ano, mes, material_id, COUNT(*) AS clientes, MIN(p) AS precio_min, quantile_disc(p, 0.1) AS precio_p10,
    quantile_disc(p, 0.5) AS precio_p50, quantile_disc(p, 0.9) AS precio_p90, MAX(p) AS precio_max
FROM price WHERE p IS NOT NULL GROUP BY ALL
