SELECT address, day, sum(credit)::DECIMAL(38, 0) AS received, sum(debit)::DECIMAL(38, 0) AS sent,
    sum(fee)::DECIMAL(38, 0) AS fees,
    sum(sum(credit - debit - fee)) OVER (PARTITION BY address ORDER BY day)::DECIMAL(38, 0)
        AS balance
FROM (
    SELECT from_address AS address, day, 0 AS credit, value AS debit, fee FROM current_transactions
    UNION ALL
    SELECT to_address, day, value, 0, 0 FROM current_transactions WHERE to_address <> ''
)
GROUP BY address, day
