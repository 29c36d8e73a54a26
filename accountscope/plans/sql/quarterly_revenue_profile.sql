WITH t AS (SELECT DISTINCT * FROM billing_transactions WHERE Customer_ID IS NOT NULL),
q AS (
  SELECT Customer_ID, Fiscal_Quarter,
    CAST(substr(Fiscal_Quarter, 4, 4) AS INTEGER) * 100 + CAST(substr(Fiscal_Quarter, 2, 1) AS INTEGER) AS quarter_key,
    coalesce(sum(Net_Revenue_USD), 0) AS net_revenue_usd
  FROM t WHERE regexp_full_match(Fiscal_Quarter, 'Q[1-4]-[0-9]{4}')
  GROUP BY Customer_ID, Fiscal_Quarter),
qp AS (
  SELECT Customer_ID,
    avg(net_revenue_usd) AS quarterly_revenue_mean,
    stddev_samp(net_revenue_usd) AS quarterly_revenue_std,
    max(net_revenue_usd) AS quarterly_revenue_max,
    min(net_revenue_usd) AS quarterly_revenue_min,
    arg_max(net_revenue_usd, quarter_key) AS quarterly_revenue_last,
    count(*) AS active_quarters,
    CASE WHEN avg(net_revenue_usd) = 0 THEN NULL
         ELSE arg_max(net_revenue_usd, quarter_key) / avg(net_revenue_usd) END AS quarterly_revenue_growth_ratio
  FROM q GROUP BY Customer_ID)
SELECT * FROM qp
