-- Common table expressions over the four tables of landed lines, for every statement to build on.
transaction_fields AS (
    SELECT *, string_split(line, ',') AS f FROM transaction_lines
),
block_fields AS (
    SELECT *, string_split(line, ',') AS f FROM block_lines
),
-- Beside the text of each field (f), its value as an integer (i) and as a number (n), or null.
numeric_fields AS (
    SELECT source, file_id, landed_on, line, f,
        list_transform(bare, lambda x, k: CASE
            WHEN regexp_full_match(x, '[+-]?[0-9]+')
                AND length(ltrim(x, '+-0')) <= if(k = value_field, 28, 15)
            THEN try_cast(x AS HUGEINT) END) AS i,
        list_transform(bare, lambda x, k: CASE
            WHEN regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND (abs(try_cast(x AS DOUBLE)) < if(k = value_field, 1e28, 1e15)
                    OR k = value_field AND regexp_full_match(x, '[+-]?0*[0-9]{1,28}(\.[0-9]*)?'))
            THEN try_cast(x AS DOUBLE) END) AS n
    FROM (
        SELECT *, list_transform(f, lambda x: trim(x, E' \t\n\f\r' || chr(11))) AS bare
        FROM (
            SELECT 'transactions' AS source, 8 AS value_field, * FROM transaction_fields
            UNION ALL
            SELECT 'blocks', 0, * FROM block_fields
        )
    )
),
fifteen_field_lines AS (
    SELECT file_id, landed_on, line, f,
        f[1] AS hash, i[2]::BIGINT AS nonce, f[3] AS block_hash, i[4]::BIGINT AS block_number,
        i[5]::BIGINT AS transaction_index, f[6] AS from_address, f[7] AS to_address,
        i[8] AS value, i[9]::BIGINT AS gas, i[10]::BIGINT AS gas_price, f[11] AS input,
        CASE WHEN i[12] BETWEEN -31536000 AND 3124223999 THEN i[12]::BIGINT END AS block_timestamp,
        i[13]::BIGINT AS max_fee, i[14]::BIGINT AS max_priority_fee,
        i[15]::BIGINT AS transaction_type,
        n[8] AS value_number, n[9] AS gas_number, n[10] AS gas_price_number, i[9] * i[10] AS fee,
        make_timestamp(block_timestamp * 1000000)::DATE AS day,
        date_trunc('month', day)::DATE AS month_start, strftime(day, '%m-%y') AS month
    FROM numeric_fields
    WHERE source = 'transactions' AND len(f) = 15
),
transactions AS (
    SELECT * FROM fifteen_field_lines
    WHERE hash <> '' AND from_address <> '' AND nonce >= 0 AND block_number >= 0
        AND transaction_index >= 0 AND value >= 0 AND gas >= 0 AND gas_price >= 0
        AND block_timestamp > 0
),
current_transactions AS (
    SELECT * FROM transactions
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY landed_on DESC, line DESC) = 1
),
payments AS (
    SELECT * FROM current_transactions WHERE value > 0 AND to_address NOT IN ('', from_address)
),
payment_lines AS (
    SELECT * FROM transactions WHERE value > 0 AND to_address NOT IN ('', from_address)
),
blocks AS (
    SELECT landed_on, line, i[1]::BIGINT AS block_number, f[2] AS block_hash, f[3] AS parent_hash,
        f[10] AS miner, i[13]::BIGINT AS weight, i[15]::BIGINT AS gas_limit,
        i[16]::BIGINT AS gas_used, i[17]::BIGINT AS block_timestamp,
        i[18]::BIGINT AS transaction_count, i[19]::BIGINT AS base_fee,
        make_timestamp(block_timestamp * 1000000)::DATE AS day,
        date_trunc('month', day)::DATE AS month_start
    FROM numeric_fields
    WHERE source = 'blocks' AND len(f) = 19 AND f[2] <> '' AND f[10] <> '' AND i[1] >= 0
        AND i[13] >= 0 AND i[15] >= 0 AND i[16] >= 0 AND i[18] >= 0
        AND i[17] BETWEEN 1 AND 3124223999
),
current_blocks AS (
    SELECT *, count(*) OVER (PARTITION BY block_hash) AS line_count FROM blocks
    QUALIFY row_number() OVER (PARTITION BY block_hash ORDER BY landed_on DESC, line DESC) = 1
),
contract_fields AS (
    SELECT *, string_split(line, ',') AS f, f[1] AS address FROM contract_lines
    WHERE line IS NOT NULL
),
contracts AS (
    SELECT DISTINCT address FROM contract_fields
    WHERE regexp_full_match(address, '0x[0-9a-fA-F]{40}')
),
calls AS (
    SELECT * FROM transactions JOIN contracts ON to_address = address
),
plain_listings AS (
    SELECT landed_on, line, f[1] AS scam_id, f[5] AS category, f[7] AS address, f[8] AS status
    FROM (SELECT *, string_split(line, ',') AS f FROM scam_lines)
    WHERE len(f) >= 7
),
listings AS (
    SELECT * FROM plain_listings
    WHERE status IS NOT NULL AND regexp_full_match(address, '0x[0-9a-fA-F]{40}')
),
listed AS (
    SELECT DISTINCT address FROM listings
),
careful_listings AS (
    SELECT landed_on, line, f[1] AS scam_id, f[2] AS name, f[5] AS category,
        lower(trim(f[7], ' ')) AS address, f[8] AS status
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
            lambda x: if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)) AS f
        FROM scam_lines
        WHERE regexp_full_match(',' || line, '(,("([^"]|"")*"|[^,"]*)){9}')
    )
    WHERE regexp_full_match(address, '0x[0-9a-f]{40}')
)
