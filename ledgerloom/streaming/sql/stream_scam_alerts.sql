SELECT hash, from_address, to_address, value::DECIMAL(38, 0) AS value, scam_id,
    min(p.landed_on) AS alerted_on
FROM payment_lines AS p JOIN listings AS l ON to_address = address AND l.landed_on <= p.landed_on
GROUP BY ALL
