WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
s AS (SELECT Customer_ID, 1 - Renewal_Probability AS p, ACV_USD / 4 AS f FROM c),
r AS (SELECT DISTINCT ON (Request_ID) * FROM score_requests)
SELECT r.Request_ID, r.Customer_ID AS customer_id, s.Customer_ID IS NOT NULL AS found, round_even(s.p, 4) AS churn_probability,
  CASE WHEN s.p IS NULL THEN NULL WHEN s.p >= 0.60 THEN 'High' WHEN s.p >= 0.30 THEN 'Medium' ELSE 'Low' END AS risk_level,
  round_even(s.f, 2) AS predicted_next_quarter_revenue_usd,
  round_even(CASE WHEN s.f IS NULL OR s.p IS NULL THEN NULL ELSE greatest(s.f, 0) * s.p END, 2) AS revenue_at_risk_usd
FROM r LEFT JOIN s ON r.Customer_ID = s.Customer_ID
