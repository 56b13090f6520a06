-- The inputs with their derived terms. Every SQL definition in the library is read after this.
WITH
-- Each text in a fecha column that is a real date written exactly yyyy-MM-dd.
valid_dates AS (
    SELECT fecha, try_cast(fecha AS DATE) AS dy
    FROM (
        SELECT fecha FROM consumos_diarios UNION SELECT fecha FROM correcciones_consumo
        UNION SELECT fecha FROM facturas_mes_ant UNION SELECT fecha FROM facturas_mes_actual
    )
    WHERE length(fecha) = 10 AND try_cast(fecha AS DATE)::VARCHAR = fecha
),
clients AS (
    SELECT *, CASE WHEN edad < 26 THEN 1 WHEN edad <= 40 THEN 2 WHEN edad <= 65 THEN 3 ELSE 4 END AS grupo_edad
    FROM clientes
),
offers AS (
    SELECT id_oferta, descripcion, try_cast(importe::VARCHAR AS DECIMAL(17, 2)) AS importe,
           coalesce(contains(descripcion, 'datos ilimitados'), false) AS unlimited
    FROM ofertas
),
invoices AS (
    SELECT source_month, id_cliente, id_oferta, try_cast(importe::VARCHAR AS DECIMAL(17, 2)) AS importe, fecha, dy
    FROM (
        SELECT 'previous' AS source_month, * FROM facturas_mes_ant
        UNION ALL SELECT 'current', * FROM facturas_mes_actual
    )
    LEFT JOIN valid_dates USING (fecha)
),
prev AS (SELECT * FROM invoices WHERE source_month = 'previous'),
cur AS (SELECT * FROM invoices WHERE source_month = 'current'),
discounted AS (
    SELECT *,
           EXISTS (
               SELECT 1 FROM prev
               WHERE prev.id_cliente = cur.id_cliente AND prev.id_oferta = cur.id_oferta AND prev.importe = cur.importe
           ) AS same_contract,
           EXISTS (SELECT 1 FROM prev WHERE prev.id_cliente = cur.id_cliente) AS same_client,
           EXISTS (SELECT 1 FROM offers WHERE offers.id_oferta = cur.id_oferta AND offers.unlimited) AS unlimited,
           round(importe::DECIMAL(27, 2) * 0.93, 2)::DECIMAL(17, 2) AS reduced
    FROM cur
),
priced AS (
    SELECT *,
           if(unlimited, try_cast(round(importe_dto::DECIMAL(27, 2) * 1.15, 2) AS DECIMAL(17, 2)), importe_dto) AS due
    FROM (SELECT *, if(same_contract, reduced, importe) AS importe_dto FROM discounted)
),
billed AS (
    SELECT id_cliente,
           count(*) FILTER (source_month = 'previous') AS n_previous,
           count(*) FILTER (source_month = 'current') AS n_current,
           coalesce(sum(importe) FILTER (source_month = 'previous'), 0)::DECIMAL(27, 2) AS amount_previous,
           coalesce(sum(importe) FILTER (source_month = 'current'), 0)::DECIMAL(27, 2) AS amount_current
    FROM invoices GROUP BY id_cliente
),
main_offers AS (
    SELECT id_cliente,
           first(id_oferta ORDER BY importe DESC NULLS LAST, id_oferta)
               FILTER (source_month = 'previous') AS from_offer,
           first(id_oferta ORDER BY importe DESC NULLS LAST, id_oferta)
               FILTER (source_month = 'current') AS to_offer
    FROM invoices WHERE id_cliente IS NOT NULL AND id_oferta IS NOT NULL GROUP BY id_cliente
),
records AS (
    SELECT id_cliente, consumo_datos_mb AS mb, sms_enviados AS sms, minutos_llamadas_movil AS mobile,
           minutos_llamadas_fijo AS landline, dy,
           coalesce(minutos_llamadas_movil, 0) + coalesce(minutos_llamadas_fijo, 0) AS minutes
    FROM consumos_diarios LEFT JOIN valid_dates USING (fecha)
),
dated AS (SELECT * FROM records WHERE id_cliente IS NOT NULL AND dy IS NOT NULL),
client_days AS (SELECT id_cliente, dy, coalesce(sum(mb), 0)::BIGINT AS day_mb FROM dated GROUP BY ALL),
silent_days AS (SELECT id_cliente, dy FROM dated WHERE sms >= 0 GROUP BY id_cliente, dy HAVING max(sms) = 0),
single_contract_totals AS (
    SELECT id_cliente, sum(mb)::BIGINT AS mb, sum(sms)::BIGINT AS sms, sum(mobile)::BIGINT AS mobile,
           sum(landline)::BIGINT AS landline
    FROM records
    WHERE id_cliente IN (SELECT id_cliente FROM cur WHERE id_oferta IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
    GROUP BY id_cliente
),
value_scores AS (
    SELECT *, (0.3 * r_mb + 0.1 * r_sms + 0.4 * r_mobile + 0.2 * r_landline)::DECIMAL(30, 13) AS score
    FROM (
        SELECT id_cliente, mb / nullif(max(mb) OVER (), 0) AS r_mb, sms / nullif(max(sms) OVER (), 0) AS r_sms,
               mobile / nullif(max(mobile) OVER (), 0) AS r_mobile,
               landline / nullif(max(landline) OVER (), 0) AS r_landline
        FROM single_contract_totals
    )
),
deciding_corrections AS (
    SELECT * FROM correcciones_consumo JOIN valid_dates USING (fecha) WHERE id_cliente IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_cliente, dy ORDER BY emitido DESC NULLS LAST, id_correccion DESC) = 1
),
movements AS (
    SELECT DISTINCT * FROM movimientos_clientes
    WHERE id_cliente IS NOT NULL AND momento IS NOT NULL AND operacion IN ('alta', 'modificacion', 'baja')
),
deciding_movements AS (
    FROM movements QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY momento DESC, id_movimiento DESC) = 1
),
-- DuckDB takes the first of repeated members and tolerates trailing commas; the parser's own tests cover those.
message_fields AS (
    SELECT id_mensaje,
           if(json_type(body, '$.id_cliente') LIKE '%BIGINT',
              try_cast(body ->> '$.id_cliente' AS BIGINT), NULL) AS id_cliente,
           if(json_type(body, '$.id_oferta') LIKE '%BIGINT',
              try_cast(body ->> '$.id_oferta' AS BIGINT), NULL) AS id_oferta,
           if(json_type(body, '$.importe') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(body ->> '$.importe' AS DECIMAL(17, 2)), NULL) AS importe,
           if(length(written) = 10 AND try_cast(written AS DATE)::VARCHAR = written,
              try_cast(written AS DATE), NULL) AS fecha
    FROM (
        SELECT *, body ->> '$.fecha' AS written
        FROM (SELECT DISTINCT id_mensaje, if(json_valid(cuerpo), cuerpo, NULL) AS body FROM mensajes_factura)
    )
),
accepted_messages AS (FROM message_fields WHERE COLUMNS(*) IS NOT NULL)
