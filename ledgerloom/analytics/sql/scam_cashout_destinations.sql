WITH cashouts AS (
    SELECT * FROM payments
    WHERE from_address IN (FROM listed) AND to_address NOT IN (FROM listed)
),
scams AS (
    SELECT to_address, count(DISTINCT scam_id) AS scam_count
    FROM cashouts JOIN listings ON from_address = address
    GROUP BY to_address
)
SELECT to_address AS address, count(*) AS cashout_count,
    sum(value)::DECIMAL(38, 0) AS cashout_value, count(DISTINCT from_address) AS source_addresses,
    scam_count, sum(value) / income AS income_share
FROM cashouts
JOIN scams USING (to_address)
JOIN (SELECT to_address, sum(value) AS income FROM payments GROUP BY ALL) USING (to_address)
GROUP BY to_address, scam_count, income
