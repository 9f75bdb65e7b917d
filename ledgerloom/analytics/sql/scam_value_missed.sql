SELECT lower(trim(to_address, ' ')) AS address, count(*) AS missed_count,
    sum(value)::DECIMAL(38, 0) AS missed_value
FROM transactions
WHERE to_address NOT IN (SELECT address FROM plain_listings)
    AND lower(trim(to_address, ' ')) IN (SELECT address FROM careful_listings)
GROUP BY ALL
