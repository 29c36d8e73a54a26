WITH d AS (
  SELECT CAST(x AS DATE) AS prediction_date, year(x) * 4 + quarter(x) AS own
  FROM (SELECT unnest(generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2024-08-01', INTERVAL 3 MONTH)) AS x)),
billed AS (
  SELECT *, CAST(Fiscal_Quarter[4:7] AS INT) * 4 + CAST(Fiscal_Quarter[2:2] AS INT) AS q
  FROM (SELECT DISTINCT * FROM billing_transactions WHERE regexp_full_match(Fiscal_Quarter, 'Q[1-4]-[0-9]{4}'))),
used AS (
  SELECT *, CAST(Snapshot_Month[1:4] AS INT) * 4 + (CAST(Snapshot_Month[6:7] AS INT) + 2) // 3 AS q
  FROM (SELECT DISTINCT * FROM usage_snapshots WHERE regexp_full_match(Snapshot_Month, '[0-9]{4}-(0[1-9]|1[0-2])'))),
engaged AS (SELECT *, year(Logged_At) * 4 + quarter(Logged_At) AS q FROM (SELECT DISTINCT * FROM engagement_log)),
revenue AS (
  SELECT prediction_date, Customer_ID, sum(Net_Revenue_USD) AS s, count(*) AS n
  FROM billed, d WHERE own - q BETWEEN 1 AND 4 AND Loaded_At < prediction_date GROUP BY ALL),
label AS (SELECT prediction_date, Customer_ID, sum(Net_Revenue_USD) AS s FROM billed, d WHERE q = own + 1 GROUP BY ALL),
users AS (
  SELECT prediction_date, Customer_ID, avg(Monthly_Active_Users) AS m
  FROM used, d WHERE own - q BETWEEN 1 AND 4 AND Loaded_At < prediction_date GROUP BY ALL),
events AS (
  SELECT prediction_date, Customer_ID, count(*) AS n
  FROM engaged, d WHERE own - q BETWEEN 1 AND 4 AND Loaded_At < prediction_date GROUP BY ALL)
SELECT prediction_date, Customer_ID, round(coalesce(revenue.s, 0), 2) AS revenue_usd, coalesce(revenue.n, 0) AS transactions,
  m AS mean_monthly_active_users, coalesce(events.n, 0) AS engagement_events, round(coalesce(label.s, 0), 2) AS next_quarter_revenue_usd
FROM (SELECT DISTINCT Customer_ID FROM accounts) CROSS JOIN d
LEFT JOIN revenue USING (prediction_date, Customer_ID) LEFT JOIN users USING (prediction_date, Customer_ID)
LEFT JOIN events USING (prediction_date, Customer_ID) LEFT JOIN label USING (prediction_date, Customer_ID)
