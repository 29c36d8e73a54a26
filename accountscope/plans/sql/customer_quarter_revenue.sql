WITH t AS (SELECT DISTINCT * FROM billing_transactions WHERE Customer_ID IS NOT NULL),
q AS (
  SELECT Customer_ID, Fiscal_Quarter,
    CAST(substr(Fiscal_Quarter, 4, 4) AS INTEGER) * 100 + CAST(substr(Fiscal_Quarter, 2, 1) AS INTEGER) AS quarter_key,
    coalesce(sum(Net_Revenue_USD), 0) AS net_revenue_usd
  FROM t WHERE regexp_full_match(Fiscal_Quarter, 'Q[1-4]-[0-9]{4}')
  GROUP BY Customer_ID, Fiscal_Quarter)
SELECT * FROM q
