SELECT row_number() OVER (ORDER BY score DESC, id_cliente)::INT AS place, id_cliente, score
FROM (SELECT id_cliente, round(score, 3)::DECIMAL(17, 3) AS score FROM value_scores WHERE score IS NOT NULL)
QUALIFY place <= 100
