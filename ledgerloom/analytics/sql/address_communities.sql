WITH RECURSIVE voters AS MATERIALIZED (
    SELECT DISTINCT unnest([from_address, from_address, to_address, to_address]) AS address,
        unnest([from_address, to_address, from_address, to_address]) AS other
    FROM payments
),
labels AS (
    SELECT DISTINCT 0 AS iteration, address, address AS community FROM voters
    UNION ALL
    SELECT iteration + 1, other, community
    FROM labels JOIN voters USING (address)
    WHERE iteration < 5
    GROUP BY iteration, other, community
    QUALIFY row_number() OVER (PARTITION BY other ORDER BY count(*) DESC, community) = 1
)
SELECT address, community, count(*) OVER (PARTITION BY community) AS community_size
FROM labels
WHERE iteration = 5
