SELECT from_address, min(nonce) AS first_nonce, max(nonce) AS last_nonce,
    max(nonce) - min(nonce) + 1 - count(*) AS missing_count,
    min(nonce + 1) FILTER (next_nonce > nonce + 1) AS first_missing,
    count(*) FILTER (hashes > 1) AS reused_count
FROM (
    SELECT from_address, nonce, count(DISTINCT hash) AS hashes,
        lead(nonce) OVER (PARTITION BY from_address ORDER BY nonce) AS next_nonce
    FROM transactions
    GROUP BY from_address, nonce
)
GROUP BY from_address
HAVING missing_count > 0 OR reused_count > 0
