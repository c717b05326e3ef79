-- Fact rows of the stored months 202501 to 202612.
SELECT * FROM dm_venta WHERE mes >= '202501' AND mes <= '202612'
