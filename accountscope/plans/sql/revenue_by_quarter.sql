WITH t AS (SELECT DISTINCT * FROM billing_transactions)
SELECT Fiscal_Quarter, CAST(substr(Fiscal_Quarter, 4, 4) AS INTEGER) * 100 + CAST(substr(Fiscal_Quarter, 2, 1) AS INTEGER) AS quarter_key,
  coalesce(sum(Net_Revenue_USD), 0) AS total_net_revenue_usd, avg(Net_Revenue_USD) AS mean_net_revenue_usd,
  count(Net_Revenue_USD) AS transactions
FROM t WHERE regexp_full_match(Fiscal_Quarter, 'Q[1-4]-[0-9]{4}') GROUP BY Fiscal_Quarter
