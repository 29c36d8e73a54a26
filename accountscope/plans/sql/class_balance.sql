WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1)
SELECT count(*) AS customers, count(*) FILTER (WHERE Churn = 1) AS churners, count(*) FILTER (WHERE Churn = 0) AS retained,
  count(*) FILTER (WHERE Churn = 1) / count(*) AS churn_rate,
  CASE WHEN count(*) FILTER (WHERE Churn = 1) = 0 THEN NULL ELSE count(*) FILTER (WHERE Churn = 0) / count(*) FILTER (WHERE Churn = 1) END AS retained_per_churner
FROM c
