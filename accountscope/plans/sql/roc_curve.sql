WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
sc AS (SELECT Customer_ID, Churn AS label, 1 - Renewal_Probability AS score,
       CASE WHEN 1 - Renewal_Probability >= 0.5 THEN 1 ELSE 0 END AS predicted FROM c WHERE Renewal_Probability IS NOT NULL),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label <> 1) AS N FROM sc),
th AS (SELECT DISTINCT score AS threshold FROM sc)
SELECT CAST(NULL AS DOUBLE) AS threshold, CASE WHEN P > 0 THEN 0.0 END AS tpr, CASE WHEN N > 0 THEN 0.0 END AS fpr FROM t
UNION ALL
SELECT th.threshold,
  CASE WHEN t.P > 0 THEN (SELECT count(*) FROM sc WHERE label = 1 AND score >= th.threshold) / t.P END,
  CASE WHEN t.N > 0 THEN (SELECT count(*) FROM sc WHERE label <> 1 AND score >= th.threshold) / t.N END
FROM th CROSS JOIN t
