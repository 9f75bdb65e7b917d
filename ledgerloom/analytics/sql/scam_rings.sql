WITH RECURSIVE named AS (
    SELECT DISTINCT scam_id, address FROM listings
),
reach AS (
    SELECT scam_id, scam_id AS other FROM named
    UNION
    SELECT reach.scam_id, b.scam_id
    FROM reach JOIN named AS a ON a.scam_id = other JOIN named AS b USING (address)
),
rings AS (
    SELECT scam_id, min(other) AS ring, count(*) AS ring_scams FROM reach GROUP BY scam_id
),
addresses AS (
    SELECT DISTINCT ring, address FROM rings JOIN named USING (scam_id)
),
income AS (
    SELECT recipient.ring, sum(value) AS value
    FROM payments
    JOIN addresses AS recipient ON recipient.address = to_address
    LEFT JOIN addresses AS sender ON sender.address = from_address
    WHERE sender.ring IS DISTINCT FROM recipient.ring
    GROUP BY recipient.ring
)
SELECT scam_id, ring, ring_scams, ring_addresses, coalesce(value, 0)::DECIMAL(38, 0) AS ring_value
FROM rings
JOIN (SELECT ring, count(*) AS ring_addresses FROM addresses GROUP BY ring) USING (ring)
LEFT JOIN income USING (ring)
