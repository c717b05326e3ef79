-- The fact, every row as stored.
SELECT * FROM dm_venta
