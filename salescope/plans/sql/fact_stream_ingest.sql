-- The fact, every row once per occurrence.
SELECT * FROM dm_venta
