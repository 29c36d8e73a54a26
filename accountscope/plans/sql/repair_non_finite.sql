WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
r AS (
  SELECT Customer_ID,
    CASE WHEN Licenses_Purchased = 0 THEN NULL ELSE ACV_USD / Licenses_Purchased END AS revenue_per_license_usd,
    CASE WHEN Tenure_Months = 0 THEN NULL ELSE Lifetime_Revenue_USD / Tenure_Months END AS avg_monthly_revenue_usd,
    CASE WHEN Support_Tickets = 0 THEN NULL ELSE Escalated_Tickets / Support_Tickets END AS escalated_ticket_ratio
  FROM c),
f AS (
  SELECT Customer_ID,
    CASE WHEN isfinite(revenue_per_license_usd) THEN revenue_per_license_usd END AS revenue_per_license_usd,
    CASE WHEN isfinite(avg_monthly_revenue_usd) THEN avg_monthly_revenue_usd END AS avg_monthly_revenue_usd,
    CASE WHEN isfinite(escalated_ticket_ratio) THEN escalated_ticket_ratio END AS escalated_ticket_ratio
  FROM r),
m AS (SELECT median(revenue_per_license_usd) AS m1, median(avg_monthly_revenue_usd) AS m2,
             median(escalated_ticket_ratio) AS m3 FROM f)
SELECT Customer_ID, coalesce(revenue_per_license_usd, m1) AS revenue_per_license_usd,
       coalesce(avg_monthly_revenue_usd, m2) AS avg_monthly_revenue_usd,
       coalesce(escalated_ticket_ratio, m3) AS escalated_ticket_ratio
FROM f CROSS JOIN m
