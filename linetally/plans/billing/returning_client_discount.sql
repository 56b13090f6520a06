SELECT id_cliente, id_oferta, importe, if(same_client, reduced, importe) AS importe_dto, fecha
FROM discounted
ORDER BY id_cliente NULLS FIRST, importe DESC NULLS LAST
