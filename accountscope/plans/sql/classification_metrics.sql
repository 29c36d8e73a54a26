WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
sc AS (SELECT Customer_ID, Churn AS label, 1 - Renewal_Probability AS score,
       CASE WHEN 1 - Renewal_Probability >= 0.5 THEN 1 ELSE 0 END AS predicted FROM c WHERE Renewal_Probability IS NOT NULL),
k AS (SELECT count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn, count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn FROM sc),
r AS (SELECT *,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
  CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
  tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS n FROM k),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
                CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END AS acc FROM r)
SELECT '0' AS class_label, CAST(p0 AS DOUBLE) AS precision, CAST(r0 AS DOUBLE) AS recall, CAST(f0 AS DOUBLE) AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n = 0 THEN 0 ELSE (p1 * s1 + p0 * s0) / n END,
  CASE WHEN n = 0 THEN 0 ELSE (r1 * s1 + r0 * s0) / n END, CASE WHEN n = 0 THEN 0 ELSE (f1 * s1 + f0 * s0) / n END, n FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM f
