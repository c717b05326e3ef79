-- Rows, customers, repeated customers and exact copies per snapshot month.
WITH per_mes AS (
    SELECT mes, COUNT(*) AS filas, COUNT(DISTINCT cliente_id) AS clientes FROM dm_cliente GROUP BY mes
), rep AS (
    SELECT mes, COUNT(*) AS clientes_repetidos FROM (
        SELECT mes, cliente_id FROM dm_cliente GROUP BY mes, cliente_id HAVING COUNT(*) > 1) GROUP BY mes
), dist AS (
    SELECT mes, COUNT(*) AS distintas FROM (SELECT DISTINCT * FROM dm_cliente) GROUP BY mes
)
SELECT p.mes, p.filas, p.clientes, COALESCE(r.clientes_repetidos, 0) AS clientes_repetidos,
    p.filas - d.distintas AS copias_exactas
FROM per_mes p LEFT JOIN rep r ON r.mes = p.mes JOIN dist d ON d.mes = p.mes
