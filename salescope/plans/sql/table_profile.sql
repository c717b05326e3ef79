-- Rows, NULLs and distinct non-NULL values of every fact column.
SELECT 'numero_documento_venta' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(numero_documento_venta) AS nulos, COUNT(DISTINCT numero_documento_venta) AS distintos FROM dm_venta
UNION ALL
SELECT 'posicion_venta' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(posicion_venta) AS nulos, COUNT(DISTINCT posicion_venta) AS distintos FROM dm_venta
UNION ALL
SELECT 'fecha_venta' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(fecha_venta) AS nulos, COUNT(DISTINCT fecha_venta) AS distintos FROM dm_venta
UNION ALL
SELECT 'mes' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(mes) AS nulos, COUNT(DISTINCT mes) AS distintos FROM dm_venta
UNION ALL
SELECT 'anomes' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(anomes) AS nulos, COUNT(DISTINCT anomes) AS distintos FROM dm_venta
UNION ALL
SELECT 'semana' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(semana) AS nulos, COUNT(DISTINCT semana) AS distintos FROM dm_venta
UNION ALL
SELECT 'semana_dia' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(semana_dia) AS nulos, COUNT(DISTINCT semana_dia) AS distintos FROM dm_venta
UNION ALL
SELECT 'cliente_id' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(cliente_id) AS nulos, COUNT(DISTINCT cliente_id) AS distintos FROM dm_venta
UNION ALL
SELECT 'material_id' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(material_id) AS nulos, COUNT(DISTINCT material_id) AS distintos FROM dm_venta
UNION ALL
SELECT 'clase_venta' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(clase_venta) AS nulos, COUNT(DISTINCT clase_venta) AS distintos FROM dm_venta
UNION ALL
SELECT 'agrupador' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(agrupador) AS nulos, COUNT(DISTINCT agrupador) AS distintos FROM dm_venta
UNION ALL
SELECT 'estado_venta' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(estado_venta) AS nulos, COUNT(DISTINCT estado_venta) AS distintos FROM dm_venta
UNION ALL
SELECT 'indicadores_comerciales' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(indicadores_comerciales) AS nulos, COUNT(DISTINCT indicadores_comerciales) AS distintos FROM dm_venta
UNION ALL
SELECT 'estratificacion' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(estratificacion) AS nulos, COUNT(DISTINCT estratificacion) AS distintos FROM dm_venta
UNION ALL
SELECT 'direccion' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(direccion) AS nulos, COUNT(DISTINCT direccion) AS distintos FROM dm_venta
UNION ALL
SELECT 'gerencia' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(gerencia) AS nulos, COUNT(DISTINCT gerencia) AS distintos FROM dm_venta
UNION ALL
SELECT 'direccion_historia' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(direccion_historia) AS nulos, COUNT(DISTINCT direccion_historia) AS distintos FROM dm_venta
UNION ALL
SELECT 'gerencia_historia' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(gerencia_historia) AS nulos, COUNT(DISTINCT gerencia_historia) AS distintos FROM dm_venta
UNION ALL
SELECT 'direccion_venta' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(direccion_venta) AS nulos, COUNT(DISTINCT direccion_venta) AS distintos FROM dm_venta
UNION ALL
SELECT 'gerencia_venta' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(gerencia_venta) AS nulos, COUNT(DISTINCT gerencia_venta) AS distintos FROM dm_venta
UNION ALL
SELECT 'unidad_negocio_revenue_1yp' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(unidad_negocio_revenue_1yp) AS nulos, COUNT(DISTINCT unidad_negocio_revenue_1yp) AS distintos FROM dm_venta
UNION ALL
SELECT 'hl' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(hl) AS nulos, COUNT(DISTINCT hl) AS distintos FROM dm_venta
UNION ALL
SELECT 'caja_fisica' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(caja_fisica) AS nulos, COUNT(DISTINCT caja_fisica) AS distintos FROM dm_venta
UNION ALL
SELECT 'caja_equivalente' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(caja_equivalente) AS nulos, COUNT(DISTINCT caja_equivalente) AS distintos FROM dm_venta
UNION ALL
SELECT 'gsi' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(gsi) AS nulos, COUNT(DISTINCT gsi) AS distintos FROM dm_venta
UNION ALL
SELECT 'excise' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(excise) AS nulos, COUNT(DISTINCT excise) AS distintos FROM dm_venta
UNION ALL
SELECT 'descuento' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(descuento) AS nulos, COUNT(DISTINCT descuento) AS distintos FROM dm_venta
UNION ALL
SELECT 'descuento_canal' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(descuento_canal) AS nulos, COUNT(DISTINCT descuento_canal) AS distintos FROM dm_venta
UNION ALL
SELECT 'descuento_promocion' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(descuento_promocion) AS nulos, COUNT(DISTINCT descuento_promocion) AS distintos FROM dm_venta
UNION ALL
SELECT 'descuento_combo' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(descuento_combo) AS nulos, COUNT(DISTINCT descuento_combo) AS distintos FROM dm_venta
UNION ALL
SELECT 'nr' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(nr) AS nulos, COUNT(DISTINCT nr) AS distintos FROM dm_venta
UNION ALL
SELECT 'ptr' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(ptr) AS nulos, COUNT(DISTINCT ptr) AS distintos FROM dm_venta
UNION ALL
SELECT 'ptc' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(ptc) AS nulos, COUNT(DISTINCT ptc) AS distintos FROM dm_venta
UNION ALL
SELECT 'porte' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(porte) AS nulos, COUNT(DISTINCT porte) AS distintos FROM dm_venta
UNION ALL
SELECT 'vic' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(vic) AS nulos, COUNT(DISTINCT vic) AS distintos FROM dm_venta
UNION ALL
SELECT 'vlc' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(vlc) AS nulos, COUNT(DISTINCT vlc) AS distintos FROM dm_venta
UNION ALL
SELECT 'maco' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(maco) AS nulos, COUNT(DISTINCT maco) AS distintos FROM dm_venta
UNION ALL
SELECT 'subtotal' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(subtotal) AS nulos, COUNT(DISTINCT subtotal) AS distintos FROM dm_venta
UNION ALL
SELECT 'valor_venta' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(valor_venta) AS nulos, COUNT(DISTINCT valor_venta) AS distintos FROM dm_venta
UNION ALL
SELECT 'valor_neto' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(valor_neto) AS nulos, COUNT(DISTINCT valor_neto) AS distintos FROM dm_venta
UNION ALL
SELECT 'isc' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(isc) AS nulos, COUNT(DISTINCT isc) AS distintos FROM dm_venta
UNION ALL
SELECT 'igv' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(igv) AS nulos, COUNT(DISTINCT igv) AS distintos FROM dm_venta
UNION ALL
SELECT 'total' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(total) AS nulos, COUNT(DISTINCT total) AS distintos FROM dm_venta
UNION ALL
SELECT 'fecha_carga' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(fecha_carga) AS nulos, COUNT(DISTINCT fecha_carga) AS distintos FROM dm_venta
