SELECT row_number() OVER (
           ORDER BY id_cliente NULLS LAST, importe DESC NULLS LAST, id_oferta NULLS LAST, fecha NULLS LAST
       )::INT AS row_no,
       id_cliente, id_oferta, importe, fecha
FROM cur
QUALIFY row_no <= 40
