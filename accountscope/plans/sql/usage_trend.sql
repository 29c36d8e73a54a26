WITH uo AS (
  SELECT * EXCLUDE (_ord), min(_ord) AS _ord FROM (
    SELECT *, row_number() OVER () AS _ord FROM usage_snapshots) WHERE Customer_ID IS NOT NULL
  GROUP BY ALL),
ur AS (
  SELECT Customer_ID, Monthly_Active_Users,
    row_number() OVER (PARTITION BY Customer_ID ORDER BY Snapshot_Month DESC NULLS FIRST, _ord DESC) AS rn
  FROM uo),
ut AS (
  SELECT Customer_ID, avg(Monthly_Active_Users) FILTER (WHERE rn <= 3) AS usage_recent_mau,
    avg(Monthly_Active_Users) AS _all
  FROM ur GROUP BY Customer_ID),
trend AS (
  SELECT Customer_ID, usage_recent_mau,
    CASE WHEN _all = 0 THEN NULL ELSE usage_recent_mau / _all END AS usage_trend_ratio FROM ut)
SELECT * FROM trend
