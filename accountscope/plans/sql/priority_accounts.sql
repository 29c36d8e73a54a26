WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
s AS (SELECT *, 1 - Renewal_Probability AS churn_probability, ACV_USD / 4 AS forecast,
       CASE WHEN ACV_USD IS NULL THEN NULL ELSE greatest(ACV_USD / 4, 0) END * (1 - Renewal_Probability) AS revenue_at_risk_usd FROM c)
SELECT CAST(row_number() OVER (ORDER BY rar DESC, Customer_ID) AS INTEGER) AS priority_rank, Customer_ID, rar AS revenue_at_risk_usd
FROM (SELECT Customer_ID, round_even(revenue_at_risk_usd, 2) AS rar FROM s WHERE revenue_at_risk_usd IS NOT NULL)
ORDER BY rar DESC, Customer_ID LIMIT 5
