WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
cr AS (
SELECT 'Geo_ID' AS feature, CASE WHEN count(Geo_ID) >= 2 AND isfinite(corr(CAST(Geo_ID AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Geo_ID AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Industry_ID' AS feature, CASE WHEN count(Industry_ID) >= 2 AND isfinite(corr(CAST(Industry_ID AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Industry_ID AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Product_ID' AS feature, CASE WHEN count(Product_ID) >= 2 AND isfinite(corr(CAST(Product_ID AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Product_ID AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Next_Quarter_Revenue_USD' AS feature, CASE WHEN count(Next_Quarter_Revenue_USD) >= 2 AND isfinite(corr(CAST(Next_Quarter_Revenue_USD AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Next_Quarter_Revenue_USD AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Tenure_Months' AS feature, CASE WHEN count(Tenure_Months) >= 2 AND isfinite(corr(CAST(Tenure_Months AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Tenure_Months AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Licenses_Purchased' AS feature, CASE WHEN count(Licenses_Purchased) >= 2 AND isfinite(corr(CAST(Licenses_Purchased AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Licenses_Purchased AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Daily_Active_Users' AS feature, CASE WHEN count(Daily_Active_Users) >= 2 AND isfinite(corr(CAST(Daily_Active_Users AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Daily_Active_Users AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Support_Tickets' AS feature, CASE WHEN count(Support_Tickets) >= 2 AND isfinite(corr(CAST(Support_Tickets AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Support_Tickets AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Escalated_Tickets' AS feature, CASE WHEN count(Escalated_Tickets) >= 2 AND isfinite(corr(CAST(Escalated_Tickets AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Escalated_Tickets AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'ACV_USD' AS feature, CASE WHEN count(ACV_USD) >= 2 AND isfinite(corr(CAST(ACV_USD AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(ACV_USD AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Lifetime_Revenue_USD' AS feature, CASE WHEN count(Lifetime_Revenue_USD) >= 2 AND isfinite(corr(CAST(Lifetime_Revenue_USD AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Lifetime_Revenue_USD AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Add_On_Revenue_USD' AS feature, CASE WHEN count(Add_On_Revenue_USD) >= 2 AND isfinite(corr(CAST(Add_On_Revenue_USD AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Add_On_Revenue_USD AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Payment_Delay_Days' AS feature, CASE WHEN count(Payment_Delay_Days) >= 2 AND isfinite(corr(CAST(Payment_Delay_Days AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Payment_Delay_Days AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Health_Score' AS feature, CASE WHEN count(Health_Score) >= 2 AND isfinite(corr(CAST(Health_Score AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Health_Score AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'CSAT_Score' AS feature, CASE WHEN count(CSAT_Score) >= 2 AND isfinite(corr(CAST(CSAT_Score AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(CSAT_Score AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'NPS_Score' AS feature, CASE WHEN count(NPS_Score) >= 2 AND isfinite(corr(CAST(NPS_Score AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(NPS_Score AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Renewal_Probability' AS feature, CASE WHEN count(Renewal_Probability) >= 2 AND isfinite(corr(CAST(Renewal_Probability AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Renewal_Probability AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Feature_Adoption_Pct' AS feature, CASE WHEN count(Feature_Adoption_Pct) >= 2 AND isfinite(corr(CAST(Feature_Adoption_Pct AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Feature_Adoption_Pct AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Discount_Pct' AS feature, CASE WHEN count(Discount_Pct) >= 2 AND isfinite(corr(CAST(Discount_Pct AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Discount_Pct AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Employees' AS feature, CASE WHEN count(Employees) >= 2 AND isfinite(corr(CAST(Employees AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Employees AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
)
SELECT CAST(row_number() OVER (ORDER BY abs(correlation) DESC, feature) AS INTEGER) AS rank, feature, correlation FROM cr WHERE correlation IS NOT NULL ORDER BY abs(correlation) DESC, feature LIMIT 15
