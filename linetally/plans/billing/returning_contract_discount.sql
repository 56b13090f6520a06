SELECT id_cliente, id_oferta, importe, importe_dto, fecha
FROM priced
ORDER BY id_cliente NULLS FIRST, importe DESC NULLS LAST
