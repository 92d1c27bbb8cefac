WITH RECURSIVE sent AS (
    SELECT origin_account AS a, destination_account AS b
    FROM transfers WHERE status = 1 AND transfer_value > 0 AND a <> b
), links AS (
    SELECT a, b FROM sent INTERSECT SELECT b, a FROM sent
), chained AS (
    SELECT a, a AS b FROM links
    UNION
    SELECT chained.a, links.b FROM chained JOIN links ON links.a = chained.b
)
SELECT a AS account_id, min(b) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.a = chained.a) AS partners
FROM chained GROUP BY a
