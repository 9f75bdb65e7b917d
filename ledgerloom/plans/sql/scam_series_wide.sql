SELECT month_start,
    (sum(total_value) FILTER (category = 'Phishing'))::DOUBLE AS phishing,
    (sum(total_value) FILTER (category = 'Giveaway'))::DOUBLE AS giveaway,
    (sum(total_value) FILTER (category = 'Ponzi'))::DOUBLE AS ponzi,
    (sum(total_value) FILTER (category = 'Fake Sale'))::DOUBLE AS fake_sale,
    (sum(total_value) FILTER (category = 'Impersonation'))::DOUBLE AS impersonation,
    (sum(total_value) FILTER (
        category NOT IN ('Phishing', 'Giveaway', 'Ponzi', 'Fake Sale', 'Impersonation')
    ))::DOUBLE AS other,
    count(*) - count(DISTINCT category) AS collisions
FROM scam_series_long
GROUP BY month_start
