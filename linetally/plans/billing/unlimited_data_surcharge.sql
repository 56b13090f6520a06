SELECT id_cliente, id_oferta,
       if(unlimited, try_cast(round(importe::DECIMAL(27, 2) * 1.15, 2) AS DECIMAL(17, 2)), importe) AS importe,
       due AS importe_dto, fecha
FROM priced
ORDER BY id_cliente NULLS FIRST
