WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY from_address) AS degree
    FROM (SELECT DISTINCT from_address, to_address FROM payments)
),
nodes AS MATERIALIZED (
    SELECT address, count(*) OVER () AS n
    FROM (SELECT from_address AS address FROM links UNION SELECT to_address FROM links)
),
scores AS (
    SELECT 0 AS iteration, address, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, address, n, 0.15 / n + 0.85 * (coalesce(passed, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN links ON from_address = address) / n)
    FROM scores
    LEFT JOIN (
        SELECT to_address, sum(score / degree) AS passed
        FROM scores JOIN links ON from_address = address
        GROUP BY to_address
    ) ON to_address = address
    WHERE iteration < 20
)
SELECT address, score, address IN (FROM contracts) AS is_contract FROM scores WHERE iteration = 20
