SELECT id_mensaje, emitido, fecha IS NOT NULL AS accepted, id_cliente, id_oferta, importe, fecha
FROM (SELECT DISTINCT id_mensaje, emitido FROM mensajes_factura) LEFT JOIN accepted_messages USING (id_mensaje)
