WITH RECURSIVE reach AS (
    SELECT value, from_address AS address, to_address AS other FROM payments
    UNION
    SELECT reach.value, address, to_address
    FROM reach JOIN payments ON payments.value = reach.value AND from_address = other
),
members AS (
    SELECT value, address, min(other) AS circle, count(*) AS circle_size
    FROM (FROM reach INTERSECT SELECT value, other, address FROM reach)
    GROUP BY value, address
),
inside AS (
    SELECT p.value, sender.circle, count(*) AS payment_count
    FROM payments AS p
    JOIN members AS sender ON sender.value = p.value AND sender.address = from_address
    JOIN members AS recipient ON recipient.value = p.value AND recipient.address = to_address
    WHERE sender.circle = recipient.circle
    GROUP BY ALL
)
SELECT value::DECIMAL(38, 0) AS value, address, circle, circle_size, payment_count
FROM members JOIN inside USING (value, circle)
