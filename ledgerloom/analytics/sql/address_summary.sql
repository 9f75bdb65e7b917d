WITH sides AS (
    SELECT from_address AS address, to_address AS other, true AS sent, value, day FROM payments
    UNION ALL
    SELECT to_address, from_address, false, value, day FROM payments
),
closest AS (
    SELECT address, other AS top_counterparty
    FROM sides
    GROUP BY address, other
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY sum(value) DESC, other) = 1
)
SELECT address, count(*) FILTER (sent) AS sent_count, count(*) FILTER (NOT sent) AS received_count,
    sum(if(sent, value, 0))::DECIMAL(38, 0) AS sent_value,
    sum(if(sent, 0, value))::DECIMAL(38, 0) AS received_value,
    count(DISTINCT other) AS counterparties, top_counterparty,
    min(day) AS first_seen_on, max(day) AS last_seen_on
FROM sides JOIN closest USING (address)
GROUP BY address, top_counterparty
