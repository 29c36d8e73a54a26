WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
s AS (SELECT *, 1 - Renewal_Probability AS churn_probability, ACV_USD / 4 AS forecast,
       CASE WHEN ACV_USD IS NULL THEN NULL ELSE greatest(ACV_USD / 4, 0) END * (1 - Renewal_Probability) AS revenue_at_risk_usd FROM c),
pr AS (SELECT churn_probability AS x, Health_Score AS y FROM s WHERE churn_probability IS NOT NULL AND Health_Score IS NOT NULL),
rk AS (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
              rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM pr)
SELECT CASE WHEN count(*) >= 2 AND isfinite(corr(rx, ry)) THEN corr(rx, ry) END AS spearman, count(*) AS pairs FROM rk
