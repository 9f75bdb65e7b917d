SELECT from_address, count(DISTINCT to_address) AS scam_addresses, count(*) AS loss_count,
    sum(value)::DECIMAL(38, 0) AS lost_value, min(day) AS first_loss_on, max(day) AS last_loss_on
FROM payments
WHERE to_address IN (FROM listed) AND from_address NOT IN (FROM listed)
GROUP BY from_address
HAVING scam_addresses >= 2
