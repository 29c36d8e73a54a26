WITH t AS (SELECT DISTINCT * FROM billing_transactions WHERE Customer_ID IS NOT NULL)
SELECT Customer_ID,
  count(Transaction_ID) AS txn_count,
  count(*) FILTER (WHERE Transaction_Type = 'Renewal') AS txn_renewal_count,
  coalesce(sum(Net_Revenue_USD), 0) AS txn_total_revenue_usd,
  avg(Net_Revenue_USD) AS txn_mean_revenue_usd,
  coalesce(sum(Total_Billed_USD), 0) AS txn_total_billed_usd,
  coalesce(sum(Add_On_Revenue_USD), 0) AS txn_addon_revenue_usd,
  avg(Discount_Pct) AS txn_mean_discount_pct,
  avg(Payment_Delay_Days) AS txn_mean_payment_delay_days,
  max(Payment_Delay_Days) AS txn_max_payment_delay_days,
  avg(CASE WHEN Auto_Renewal = 'Yes' THEN 1.0 ELSE 0.0 END) AS txn_auto_renewal_rate,
  1 - avg(CASE WHEN Payment_Status = 'Paid' THEN 1.0 ELSE 0.0 END) AS txn_failed_payment_rate
FROM t GROUP BY Customer_ID
