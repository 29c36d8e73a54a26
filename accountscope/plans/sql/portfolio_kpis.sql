WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
s AS (SELECT *, 1 - Renewal_Probability AS churn_probability, ACV_USD / 4 AS forecast,
       CASE WHEN ACV_USD IS NULL THEN NULL ELSE greatest(ACV_USD / 4, 0) END * (1 - Renewal_Probability) AS revenue_at_risk_usd FROM c),
b AS (SELECT *, CASE WHEN churn_probability IS NULL THEN NULL WHEN churn_probability >= 0.60 THEN 'High' WHEN churn_probability >= 0.30 THEN 'Medium' ELSE 'Low' END AS risk_level FROM s WHERE churn_probability IS NOT NULL),
t5 AS (SELECT sum(revenue_at_risk_usd) AS top5 FROM (SELECT revenue_at_risk_usd FROM b WHERE revenue_at_risk_usd IS NOT NULL
       ORDER BY revenue_at_risk_usd DESC LIMIT 5))
SELECT risk_level, count(*) AS accounts, coalesce(sum(revenue_at_risk_usd), 0.0) AS revenue_at_risk_usd,
  avg(churn_probability) AS mean_churn_probability, CAST(NULL AS DOUBLE) AS top5_revenue_at_risk_usd
FROM b GROUP BY risk_level
UNION ALL
SELECT 'All', count(*), coalesce(sum(revenue_at_risk_usd), 0.0), avg(churn_probability), (SELECT top5 FROM t5) FROM b
