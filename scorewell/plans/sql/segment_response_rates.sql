-- Observed response per cleaned segment and acquisition channel.
SELECT
    lower(trim(CUSTOMER_SEGMENT, ' ')) AS customer_segment,
    lower(trim(ACQUISITION_CHANNEL, ' ')) AS acquisition_channel,
    CAST(count(*) AS BIGINT) AS rows,
    CAST(count_if(coalesce(CAMPAIGN_RESPONSE IN (0, 1), false)) AS BIGINT) AS labelled_rows,
    CAST(count_if(coalesce(CAMPAIGN_RESPONSE = 1, false)) AS BIGINT) AS positives,
    CAST(count_if(coalesce(CAMPAIGN_RESPONSE = 1, false)) AS DOUBLE) / nullif(count_if(coalesce(CAMPAIGN_RESPONSE IN (0, 1), false)), 0) AS response_rate
FROM campaign_customers
WHERE CUSTOMER_ID IS NOT NULL
GROUP BY 1, 2
