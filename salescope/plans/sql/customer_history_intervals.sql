-- Runs of consecutive snapshot months of a customer with the same direccion, gerencia, centro.
WITH d AS (
    SELECT mes, cliente_id, direccion, gerencia, centro,
        CAST(substr(mes, 1, 4) AS INTEGER) * 12 + CAST(substr(mes, 5, 2) AS INTEGER) AS idx
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY mes, cliente_id
            ORDER BY centro DESC NULLS LAST, unidad_negocio_revenue_volumen_meta DESC NULLS LAST,
                     gerencia DESC NULLS LAST, direccion DESC NULLS LAST) AS rn
        FROM dm_cliente) WHERE rn = 1
), f AS (
    SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                     OR lag(direccion) OVER w IS DISTINCT FROM direccion
                     OR lag(gerencia) OVER w IS DISTINCT FROM gerencia
                     OR lag(centro) OVER w IS DISTINCT FROM centro THEN 1 ELSE 0 END AS start
    FROM d WINDOW w AS (PARTITION BY cliente_id ORDER BY mes)
), r AS (
    SELECT *, SUM(start) OVER (PARTITION BY cliente_id ORDER BY mes ROWS UNBOUNDED PRECEDING) AS run FROM f
)
SELECT cliente_id, MIN(mes) AS desde_mes, MAX(mes) AS hasta_mes, ANY_VALUE(direccion) AS direccion,
    ANY_VALUE(gerencia) AS gerencia, ANY_VALUE(centro) AS centro, CAST(COUNT(*) AS INTEGER) AS meses
FROM r GROUP BY cliente_id, run
