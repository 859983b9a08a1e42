-- Rows per exact raw spelling of each categorical column, with the value it cleans to.
WITH src AS (SELECT * FROM campaign_customers WHERE CUSTOMER_ID IS NOT NULL),
long AS (
    SELECT 'customer_segment' AS column_name, CUSTOMER_SEGMENT AS raw_value FROM src
    UNION ALL SELECT 'acquisition_channel', ACQUISITION_CHANNEL FROM src
    UNION ALL SELECT 'employment_type', EMPLOYMENT_TYPE FROM src
)
SELECT column_name, raw_value, lower(trim(raw_value, ' ')) AS cleaned_value, CAST(count(*) AS BIGINT) AS rows
FROM long
GROUP BY column_name, raw_value
