-- Customer ids in more than one row, with row and distinct-row counts and load-time span.
WITH copies AS (
    SELECT *, count(*) AS copies FROM campaign_customers WHERE CUSTOMER_ID IS NOT NULL GROUP BY ALL
)
SELECT
    CUSTOMER_ID AS customer_id,
    CAST(sum(copies) AS BIGINT) AS n_rows,
    CAST(count(*) AS BIGINT) AS n_distinct_rows,
    min(LOADED_AT) AS first_loaded_at,
    max(LOADED_AT) AS last_loaded_at
FROM copies
GROUP BY CUSTOMER_ID
HAVING sum(copies) > 1
