-- How late rows arrive after their campaign date, per campaign month (lag over 7 days is late).
WITH dated AS (
    SELECT
        CASE WHEN regexp_full_match(CAMPAIGN_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(CAMPAIGN_DATE AS DATE) END AS d,
        CAST(timezone('UTC', LOADED_AT) AS DATE) AS loaded_day
    FROM campaign_customers
    WHERE CUSTOMER_ID IS NOT NULL
)
SELECT
    date_trunc('month', d)::DATE AS campaign_month_start,
    CAST(count(*) AS BIGINT) AS rows,
    CAST(count_if(date_diff('day', d, loaded_day) > 7) AS BIGINT) AS late_rows,
    CAST(count_if(date_diff('day', d, loaded_day) > 7) AS DOUBLE) / count(*) AS late_share,
    CAST(max(date_diff('day', d, loaded_day)) AS INTEGER) AS max_lag_days
FROM dated
WHERE d IS NOT NULL
GROUP BY 1
