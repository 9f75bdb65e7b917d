SELECT scam_id, address, nullif(name, '') AS name, nullif(category, '') AS category,
    nullif(status, '') AS status,
    min(landed_on) OVER (PARTITION BY scam_id, address) AS first_listed_on
FROM careful_listings
QUALIFY row_number() OVER (PARTITION BY scam_id, address ORDER BY landed_on DESC, line DESC) = 1
