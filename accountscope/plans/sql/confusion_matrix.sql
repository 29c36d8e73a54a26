WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
sc AS (SELECT Customer_ID, Churn AS label, 1 - Renewal_Probability AS score,
       CASE WHEN 1 - Renewal_Probability >= 0.5 THEN 1 ELSE 0 END AS predicted FROM c WHERE Renewal_Probability IS NOT NULL),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(label, predicted))
SELECT cells.label, cells.predicted, count(sc.label) AS rows_count
FROM cells LEFT JOIN sc ON cells.label = sc.label AND cells.predicted = sc.predicted
GROUP BY cells.label, cells.predicted
