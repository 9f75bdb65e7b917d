WITH RECURSIVE shares AS (
    SELECT from_address, to_address, value / sum(value) OVER (PARTITION BY to_address) AS share
    FROM payments
    WHERE to_address NOT IN (FROM listed)
    UNION ALL
    SELECT address, address, 1 FROM listed
),
scores AS (
    SELECT 0 AS iteration, address, 1::DOUBLE AS taint FROM listed
    UNION ALL
    SELECT iteration + 1, to_address, sum(share * taint)
    FROM scores JOIN shares ON from_address = address
    WHERE iteration < 10
    GROUP BY iteration, to_address
)
SELECT address, taint FROM scores ANTI JOIN listed USING (address) WHERE iteration = 10
