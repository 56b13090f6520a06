WITH RECURSIVE named AS (
    SELECT id_cliente, pais, provincia, edad, trim(regexp_replace(lower(nombre), '[ \t\r\n]+', ' ', 'g'), ' ') AS name
    FROM clients WHERE name <> ''
),
-- levenshtein() counts bytes, so it only preselects; the edit itself is checked by code point.
near AS MATERIALIZED (
    SELECT x.id_cliente AS a, y.id_cliente AS b, x.name AS longer, y.name AS other
    FROM named x JOIN named y USING (pais, provincia, edad)
    WHERE x.id_cliente <> y.id_cliente AND length(x.name) - length(y.name) IN (0, 1)
      AND levenshtein(x.name, y.name) <= 4
),
edits AS (
    SELECT a, b FROM (SELECT *, unnest(range(length(longer))) AS i FROM near)
    WHERE left(longer, i) = left(other, i)
      AND substr(longer, i + 2) = substr(other, i + 2 - (length(longer) - length(other)))
),
links AS (SELECT a, b FROM edits UNION SELECT b, a FROM edits),
reachable(a, b) AS (
    FROM links UNION SELECT reachable.a, links.b FROM reachable JOIN links ON links.a = reachable.b
)
SELECT a AS id_cliente, min(b) AS group_id, count(*) AS group_size FROM reachable GROUP BY a
