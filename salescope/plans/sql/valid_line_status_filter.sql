-- Fact lines with the closed, billed status.
SELECT * FROM dm_venta WHERE estado_venta = 'C'
