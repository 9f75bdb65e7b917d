WITH RECURSIVE trails AS (
    SELECT to_address AS address, 1 AS length, block_timestamp AS reached
    FROM payments
    WHERE from_address IN (FROM listed)
    UNION
    SELECT to_address, length + 1, block_timestamp
    FROM trails JOIN payments ON from_address = address AND block_timestamp >= reached
    WHERE length < 6
)
SELECT address, min(length) AS hops, min(reached) AS first_reached
FROM trails ANTI JOIN listed USING (address)
GROUP BY address
