WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
rf AS (SELECT Customer_ID, Next_Quarter_Revenue_USD AS actual, ACV_USD / 4 AS predicted FROM c
        WHERE ACV_USD IS NOT NULL AND Next_Quarter_Revenue_USD IS NOT NULL),
m AS (SELECT count(*) AS n, avg((actual - predicted) ^ 2) AS mse, avg(abs(actual - predicted)) AS mae,
        sum((actual - predicted) ^ 2) AS sse, sum((actual - (SELECT avg(actual) FROM rf)) ^ 2) AS sst FROM rf),
r AS (SELECT n, sqrt(mse) AS rmse, mae, CASE WHEN sst = 0 THEN NULL ELSE 1 - sse / sst END AS r2 FROM m)
SELECT n, rmse, mae, r2, CASE WHEN n > 2 THEN 1 - (1 - r2) * (n - 1) / (n - 2) END AS adjusted_r2 FROM r
