WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
u AS (SELECT DISTINCT * FROM usage_snapshots WHERE Customer_ID IS NOT NULL),
m AS (SELECT Customer_ID, avg(Monthly_Active_Users) AS mau FROM u GROUP BY Customer_ID),
j AS (SELECT c.Customer_ID, m.mau,
        CASE WHEN c.Tenure_Months = 0 THEN NULL ELSE c.Lifetime_Revenue_USD / c.Tenure_Months END AS amr
      FROM c LEFT JOIN m USING (Customer_ID))
SELECT Customer_ID, CASE WHEN mau IS NULL THEN NULL ELSE ln(1 + greatest(mau, 0)) END AS log_usage_mean_mau, CASE WHEN amr IS NULL THEN NULL ELSE ln(1 + greatest(amr, 0)) END AS log_avg_monthly_revenue_usd
FROM j
