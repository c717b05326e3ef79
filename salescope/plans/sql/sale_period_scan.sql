-- Every line sold in the period, whatever month it is filed under.
SELECT * FROM dm_venta WHERE fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
