WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
s AS (SELECT *, 1 - Renewal_Probability AS churn_probability, ACV_USD / 4 AS forecast,
       CASE WHEN ACV_USD IS NULL THEN NULL ELSE greatest(ACV_USD / 4, 0) END * (1 - Renewal_Probability) AS revenue_at_risk_usd FROM c),
s2 AS (SELECT *, CASE WHEN forecast IS NULL THEN NULL ELSE greatest(forecast, 0) END AS potential FROM s),
r1 AS (SELECT v, (below + (cnt + 1) / 2.0) / n AS p FROM (
    SELECT v, cnt, coalesce(sum(cnt) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below,
      sum(cnt) OVER () AS n
    FROM (SELECT churn_probability AS v, count(*) AS cnt FROM s2 WHERE churn_probability IS NOT NULL GROUP BY 1))),
r2 AS (SELECT v, (below + (cnt + 1) / 2.0) / n AS p FROM (
    SELECT v, cnt, coalesce(sum(cnt) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below,
      sum(cnt) OVER () AS n
    FROM (SELECT potential AS v, count(*) AS cnt FROM s2 WHERE potential IS NOT NULL GROUP BY 1))),
r3 AS (SELECT v, (below + (cnt + 1) / 2.0) / n AS p FROM (
    SELECT v, cnt, coalesce(sum(cnt) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below,
      sum(cnt) OVER () AS n
    FROM (SELECT revenue_at_risk_usd AS v, count(*) AS cnt FROM s2 WHERE revenue_at_risk_usd IS NOT NULL GROUP BY 1))),
ap AS (SELECT v, (below + (cnt + 1) / 2.0) / n AS p FROM (
    SELECT v, cnt, coalesce(sum(cnt) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below,
      sum(cnt) OVER () AS n
    FROM (SELECT Feature_Adoption_Pct AS v, count(*) AS cnt FROM s2 WHERE Feature_Adoption_Pct IS NOT NULL GROUP BY 1)))
SELECT Customer_ID, churn_probability, CASE WHEN churn_probability IS NULL THEN NULL WHEN churn_probability >= 0.60 THEN 'High' WHEN churn_probability >= 0.30 THEN 'Medium' ELSE 'Low' END AS risk_level, forecast AS predicted_next_quarter_revenue_usd,
  revenue_at_risk_usd, Cluster_Label AS segment,
  CASE WHEN ap.p IS NULL THEN NULL WHEN ap.p >= 0.66 THEN 'High' WHEN ap.p >= 0.33 THEN 'Moderate' ELSE 'Low' END AS engagement_level,
  round_even(r1.p * 100, 1) AS risk_score, round_even(r2.p * 100, 1) AS revenue_potential_score,
  round_even(r3.p * 100, 1) AS priority_score
FROM s2 LEFT JOIN r1 ON s2.churn_probability = r1.v LEFT JOIN r2 ON s2.potential = r2.v
  LEFT JOIN r3 ON s2.revenue_at_risk_usd = r3.v LEFT JOIN ap ON s2.Feature_Adoption_Pct = ap.v
