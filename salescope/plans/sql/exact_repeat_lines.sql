-- Fact rows occurring more than once with every column equal.
SELECT numero_documento_venta, posicion_venta, fecha_carga, copias FROM (
    SELECT *, COUNT(*) AS copias FROM dm_venta GROUP BY ALL
) WHERE copias > 1
