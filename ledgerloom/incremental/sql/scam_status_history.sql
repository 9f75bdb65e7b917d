WITH states AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (PARTITION BY scam_id, address, landed_on ORDER BY line DESC) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY [category, status] IS DISTINCT FROM
        lag([category, status]) OVER (PARTITION BY scam_id, address ORDER BY landed_on)
)
SELECT scam_id, address, (row_number() OVER listing)::INT AS version, category, status,
    landed_on AS valid_from, lead(landed_on) OVER listing AS valid_to
FROM changes
WINDOW listing AS (PARTITION BY scam_id, address ORDER BY landed_on)
