WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1)
SELECT Customer_ID,
  CASE WHEN Tenure_Months = 0 THEN NULL ELSE Lifetime_Revenue_USD / Tenure_Months END AS avg_monthly_revenue_usd,
  CASE WHEN Licenses_Purchased = 0 THEN NULL ELSE ACV_USD / Licenses_Purchased END AS revenue_per_license_usd,
  CASE WHEN ACV_USD = 0 THEN NULL ELSE Add_On_Revenue_USD / ACV_USD END AS addon_revenue_share,
  CASE WHEN Payment_Delay_Days IS NULL THEN NULL ELSE 1.0 / (1.0 + greatest(Payment_Delay_Days, 0)) END AS payment_reliability_score,
  CASE WHEN Tenure_Months = 0 THEN NULL ELSE Lifetime_Revenue_USD / Tenure_Months * Tenure_Months END AS clv_approximation_usd
FROM c
