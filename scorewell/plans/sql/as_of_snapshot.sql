-- campaign_customers as it stood at the end of the latest requested run date (UTC).
SELECT * FROM campaign_customers
WHERE CUSTOMER_ID IS NOT NULL
  AND LOADED_AT < (SELECT max(run_date) + INTERVAL 1 DAY FROM run_requests)::TIMESTAMP AT TIME ZONE 'UTC'
