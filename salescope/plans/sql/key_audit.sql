-- Whether document and position identify the fact's lines.
WITH k AS (SELECT numero_documento_venta, posicion_venta, COUNT(*) AS n FROM dm_venta GROUP BY 1, 2)
SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) AS filas, COUNT(*) AS claves,
    COUNT(*) FILTER (WHERE n > 1) AS claves_repetidas,
    CAST(COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS filas_repetidas,
    CAST(COALESCE(MAX(n), 0) AS BIGINT) AS max_filas
FROM k
