-- Feature rows: every campaign_customers row with a customer id, 21 cleaned inputs and 23 features.
WITH src AS (
    SELECT * FROM campaign_customers WHERE CUSTOMER_ID IS NOT NULL
), typed AS (
    SELECT
        CUSTOMER_ID AS customer_id,
        CASE WHEN regexp_full_match(CAMPAIGN_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(CAMPAIGN_DATE AS DATE) END AS campaign_date,
        CAST(CAMPAIGN_RESPONSE AS DOUBLE) AS campaign_response,
        AGE AS age,
        CASE WHEN ANNUAL_INCOME > 250000 OR isnan(ANNUAL_INCOME) THEN 250000.0::DOUBLE
             WHEN ANNUAL_INCOME < 18000 THEN 18000.0::DOUBLE ELSE ANNUAL_INCOME END AS annual_income,
        TENURE_MONTHS AS tenure_months,
        CREDIT_SCORE AS credit_score,
        EXISTING_PRODUCTS AS existing_products,
        CASE WHEN MONTHLY_SPEND > 20000 OR isnan(MONTHLY_SPEND) THEN 20000.0::DOUBLE
             WHEN MONTHLY_SPEND < 100 THEN 100.0::DOUBLE ELSE MONTHLY_SPEND END AS monthly_spend,
        CASE WHEN AVG_MONTHLY_BALANCE > 100000 OR isnan(AVG_MONTHLY_BALANCE) THEN 100000.0::DOUBLE
             ELSE AVG_MONTHLY_BALANCE END AS avg_monthly_balance,
        DIGITAL_TXN_RATIO AS digital_txn_ratio,
        MOBILE_LOGINS_30D AS mobile_logins_30d,
        BRANCH_VISITS_6M AS branch_visits_6m,
        WEB_VISITS_30D AS web_visits_30d,
        CREDIT_UTILIZATION AS credit_utilization,
        DELINQUENCY_12M AS delinquency_12m,
        MARKETING_CONTACTS_90D AS marketing_contacts_90d,
        DAYS_SINCE_LAST_TXN AS days_since_last_txn,
        lower(trim(CUSTOMER_SEGMENT, ' ')) AS customer_segment,
        lower(trim(ACQUISITION_CHANNEL, ' ')) AS acquisition_channel,
        lower(trim(EMPLOYMENT_TYPE, ' ')) AS employment_type
    FROM src
)
SELECT
    *,
    CAST(month(campaign_date) AS INTEGER) AS campaign_month,
    CAST(quarter(campaign_date) AS INTEGER) AS campaign_quarter,
    CAST(dayofweek(campaign_date) + 1 AS INTEGER) AS campaign_dayofweek,
    CASE WHEN dayofweek(campaign_date) IN (0, 6) THEN 1 ELSE 0 END AS campaign_is_weekend,
    sin(2 * pi() * CAST(month(campaign_date) AS DOUBLE) / 12) AS campaign_month_sin,
    cos(2 * pi() * CAST(month(campaign_date) AS DOUBLE) / 12) AS campaign_month_cos,
    CASE WHEN annual_income > -1 THEN ln(1 + annual_income) END AS log_income,
    CASE WHEN monthly_spend > -1 THEN ln(1 + monthly_spend) END AS log_monthly_spend,
    CASE WHEN avg_monthly_balance > -1 THEN ln(1 + avg_monthly_balance) END AS log_avg_balance,
    CASE WHEN web_visits_30d > -1 THEN ln(1 + CAST(web_visits_30d AS DOUBLE)) END AS log_web_visits,
    monthly_spend / nullif(annual_income / 12 + 1, 0) AS spend_to_income,
    avg_monthly_balance / nullif(annual_income / 12 + 1, 0) AS balance_to_income,
    CAST('0.6' AS DOUBLE) * digital_txn_ratio + CAST('0.4' AS DOUBLE) * (CAST(mobile_logins_30d AS DOUBLE) / 101) AS digital_engagement,
    mobile_logins_30d + web_visits_30d AS channel_engagement,
    CAST(existing_products AS DOUBLE) / nullif(CAST(tenure_months AS DOUBLE) / 12 + 1, 0) AS product_penetration,
    CAST(delinquency_12m AS DOUBLE) / 12 AS delinquency_rate,
    CAST(marketing_contacts_90d AS DOUBLE) / 3 AS contact_pressure,
    CASE WHEN annual_income >= 120000 AND avg_monthly_balance >= 10000 THEN 1 ELSE 0 END AS high_value_customer,
    CASE WHEN digital_txn_ratio >= CAST('0.7' AS DOUBLE) AND mobile_logins_30d >= 15 THEN 1 ELSE 0 END AS digital_customer,
    CASE WHEN credit_score < 600 OR credit_utilization > CAST('0.8' AS DOUBLE) OR delinquency_12m >= 2 THEN 1 ELSE 0 END AS credit_risk_flag,
    (annual_income / 100000) * CAST(credit_score AS DOUBLE) AS income_x_credit_score,
    digital_txn_ratio * monthly_spend AS digital_x_spend,
    tenure_months * existing_products AS tenure_x_products
FROM typed
