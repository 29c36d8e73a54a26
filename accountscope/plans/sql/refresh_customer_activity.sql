WITH billed AS (SELECT *, strftime(Loaded_At, '%Y-%m') AS m FROM (SELECT DISTINCT * FROM billing_transactions WHERE Customer_ID IS NOT NULL)),
used AS (SELECT *, strftime(Loaded_At, '%Y-%m') AS m FROM (SELECT DISTINCT * FROM usage_snapshots WHERE Customer_ID IS NOT NULL)),
engaged AS (SELECT *, strftime(Loaded_At, '%Y-%m') AS m FROM (SELECT DISTINCT * FROM engagement_log WHERE Customer_ID IS NOT NULL)),
loads AS (SELECT Customer_ID, m FROM billed UNION SELECT Customer_ID, m FROM used UNION SELECT Customer_ID, m FROM engaged),
b AS (
  SELECT l.Customer_ID, l.m, count(*) AS transactions, sum(Net_Revenue_USD) AS revenue_usd
  FROM loads l JOIN billed f ON f.Customer_ID = l.Customer_ID AND f.m <= l.m GROUP BY ALL),
u AS (
  SELECT l.Customer_ID, l.m, count(DISTINCT Snapshot_Month) AS usage_months, avg(Monthly_Active_Users) AS users
  FROM loads l JOIN used f ON f.Customer_ID = l.Customer_ID AND f.m <= l.m GROUP BY ALL),
e AS (
  SELECT l.Customer_ID, l.m, count(*) AS events
  FROM loads l JOIN engaged f ON f.Customer_ID = l.Customer_ID AND f.m <= l.m GROUP BY ALL)
SELECT Customer_ID, m AS load_month, coalesce(transactions, 0) AS transactions, coalesce(revenue_usd, 0) AS revenue_usd,
  coalesce(usage_months, 0) AS usage_months, users AS mean_monthly_active_users, coalesce(events, 0) AS engagement_events,
  m = max(m) OVER (PARTITION BY Customer_ID) AS is_current
FROM loads LEFT JOIN b USING (Customer_ID, m) LEFT JOIN u USING (Customer_ID, m) LEFT JOIN e USING (Customer_ID, m)
