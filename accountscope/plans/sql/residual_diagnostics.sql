WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
rf AS (SELECT Customer_ID, Next_Quarter_Revenue_USD AS actual, ACV_USD / 4 AS predicted FROM c
        WHERE ACV_USD IS NOT NULL AND Next_Quarter_Revenue_USD IS NOT NULL)
SELECT Customer_ID, actual, predicted, actual - predicted AS residual, avg(actual - predicted) OVER () AS mean_residual FROM rf
