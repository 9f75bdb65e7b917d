WITH RECURSIVE links AS MATERIALIZED (
    SELECT from_address AS address, to_address AS other FROM payments
    UNION
    SELECT to_address, from_address FROM payments
),
labels (address, component) USING KEY (address) AS (
    SELECT DISTINCT address, address FROM links
    UNION ALL
    SELECT links.other, min(labels.component)
    FROM labels
    JOIN links USING (address)
    JOIN recurring.labels AS known ON known.address = links.other
    WHERE labels.component < known.component
    GROUP BY links.other
)
SELECT address, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
