WITH scams AS (
    SELECT scam_id, first(category ORDER BY landed_on DESC, line DESC) AS category,
        list(DISTINCT address) AS addresses
    FROM listings
    GROUP BY scam_id
),
takings AS (
    SELECT scam_id, from_address, value, day
    FROM (SELECT *, unnest(addresses) AS to_address FROM scams) JOIN payments USING (to_address)
    WHERE NOT list_contains(addresses, from_address)
)
SELECT scam_id, category, len(addresses) AS address_count, count(value) AS payment_count,
    count(DISTINCT from_address) AS victim_count,
    coalesce(sum(value), 0)::DECIMAL(38, 0) AS total_value,
    min(day) AS first_paid_on, max(day) AS last_paid_on
FROM scams LEFT JOIN takings USING (scam_id)
GROUP BY ALL
