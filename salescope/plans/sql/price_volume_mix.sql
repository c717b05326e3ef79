-- Volume, price and mix indices of each gerencia's comparable products, 2026 against 2025.
WITH line AS (
    SELECT gerencia, material_id, year(fecha_venta) AS y, COALESCE(caja_fisica, 0) AS q, COALESCE(gsi, 0) + COALESCE(descuento, 0) AS v
    FROM dm_venta
    WHERE year(fecha_venta) IN (2025, 2026) AND direccion = 'PE Dir Centro Orient'
      AND estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas') AND indicadores_comerciales = 1),
product AS (
    SELECT gerencia, COALESCE(SUM(q) FILTER (y = 2025), 0) AS q0, COALESCE(SUM(q) FILTER (y = 2026), 0) AS q1,
        COALESCE(SUM(v) FILTER (y = 2025), 0) AS v0, COALESCE(SUM(v) FILTER (y = 2026), 0) AS v1,
        least(q0, q1, v0, v1) > 0 AS ok
    FROM line GROUP BY gerencia, material_id),
total AS (
    SELECT gerencia, COUNT(*) FILTER (ok) AS productos,
        COALESCE(SUM(q0) FILTER (ok), 0)::DECIMAL(28,6) AS CF_anterior, COALESCE(SUM(q1) FILTER (ok), 0)::DECIMAL(28,6) AS CF_actual,
        COALESCE(SUM(v0) FILTER (ok), 0)::DECIMAL(28,6) AS importe_anterior, COALESCE(SUM(v1) FILTER (ok), 0)::DECIMAL(28,6) AS importe_actual,
        COALESCE(SUM(v0) FILTER (NOT ok), 0)::DECIMAL(28,6) AS resto_anterior, COALESCE(SUM(v1) FILTER (NOT ok), 0)::DECIMAL(28,6) AS resto_actual,
        SUM(q1::DOUBLE * v0::DOUBLE / q0::DOUBLE) FILTER (ok) AS old_prices
    FROM product GROUP BY gerencia)
SELECT * EXCLUDE old_prices, CF_actual::DOUBLE / NULLIF(CF_anterior::DOUBLE, 0) AS indice_volumen,
    importe_actual::DOUBLE / old_prices AS indice_precio,
    old_prices / (importe_anterior::DOUBLE * indice_volumen) AS indice_mezcla
FROM total
