-- Rows at each stage of a run: source, extracted, deduplicated and scored.
SELECT 'source' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM campaign_customers
UNION ALL SELECT 'extracted', CAST(count(CUSTOMER_ID) AS BIGINT) FROM campaign_customers
UNION ALL SELECT 'deduplicated', CAST(count(DISTINCT CUSTOMER_ID) AS BIGINT) FROM campaign_customers
UNION ALL SELECT 'scored', CAST(count(DISTINCT CUSTOMER_ID) AS BIGINT) FROM campaign_customers
