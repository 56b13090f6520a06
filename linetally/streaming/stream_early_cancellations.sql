SELECT alta.id_movimiento AS signup_id, baja.id_movimiento AS cancellation_id, id_cliente,
       alta.momento AS signed_up, baja.momento AS cancelled
FROM movements alta JOIN movements baja USING (id_cliente)
WHERE alta.operacion = 'alta' AND baja.operacion = 'baja'
  AND baja.momento BETWEEN alta.momento AND alta.momento + INTERVAL 14 DAY
