SELECT b.month_start, count(*) AS txn_count,
    sum(gas::HUGEINT * CASE WHEN base_fee > gas_price THEN gas_price
        WHEN base_fee > 0 THEN base_fee ELSE 0 END)::DECIMAL(38, 0) AS base_fees,
    sum(fee)::DECIMAL(38, 0) - base_fees AS tips,
    tips::DOUBLE / nullif(sum(fee), 0) AS tip_share
FROM current_transactions JOIN current_blocks AS b USING (block_hash)
GROUP BY b.month_start
