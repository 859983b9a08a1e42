-- Rows of campaign_customers failing each data-quality check, with their share of all rows.
WITH flags AS (
    SELECT
        CUSTOMER_ID IS NULL AS null_customer_id,
        CAMPAIGN_DATE IS NULL AS null_campaign_date,
        CAMPAIGN_DATE IS NOT NULL AND (NOT regexp_full_match(CAMPAIGN_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR TRY_CAST(CAMPAIGN_DATE AS DATE) IS NULL) AS bad_campaign_date,
        CAMPAIGN_RESPONSE IS NULL AS null_label,
        CAMPAIGN_RESPONSE IS NOT NULL AND CAMPAIGN_RESPONSE NOT IN (0, 1) AS non_binary_label,
        ANNUAL_INCOME > 250000 OR isnan(ANNUAL_INCOME) AS income_above_cap,
        ANNUAL_INCOME < 18000 AS income_below_floor,
        MONTHLY_SPEND < 100 OR MONTHLY_SPEND > 20000 AS spend_outside_caps,
        AVG_MONTHLY_BALANCE > 100000 AS balance_above_cap,
        AVG_MONTHLY_BALANCE <= -1 AS balance_log_undefined,
        TENURE_MONTHS < 0 AS negative_tenure,
        CREDIT_UTILIZATION > 1 AS utilization_above_one
    FROM campaign_customers
), counted AS (
    UNPIVOT (
        SELECT
            count_if(coalesce(null_customer_id, false)) AS null_customer_id,
            count_if(coalesce(null_campaign_date, false)) AS null_campaign_date,
            count_if(coalesce(bad_campaign_date, false)) AS bad_campaign_date,
            count_if(coalesce(null_label, false)) AS null_label,
            count_if(coalesce(non_binary_label, false)) AS non_binary_label,
            count_if(coalesce(income_above_cap, false)) AS income_above_cap,
            count_if(coalesce(income_below_floor, false)) AS income_below_floor,
            count_if(coalesce(spend_outside_caps, false)) AS spend_outside_caps,
            count_if(coalesce(balance_above_cap, false)) AS balance_above_cap,
            count_if(coalesce(balance_log_undefined, false)) AS balance_log_undefined,
            count_if(coalesce(negative_tenure, false)) AS negative_tenure,
            count_if(coalesce(utilization_above_one, false)) AS utilization_above_one
        FROM flags
    ) ON COLUMNS(*) INTO NAME "check" VALUE rows_failing
)
SELECT "check", CAST(rows_failing AS BIGINT) AS rows_failing,
       CAST(rows_failing AS DOUBLE) / nullif((SELECT count(*) FROM campaign_customers), 0) AS share
FROM counted
