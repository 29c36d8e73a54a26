WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
e AS (SELECT DISTINCT * FROM engagement_log WHERE Customer_ID IS NOT NULL),
ef AS (
  SELECT Customer_ID, count(Engagement_Event_ID) AS eng_event_count,
    avg(Score) AS eng_mean_score, avg(Resolution_Days) AS eng_mean_resolution_days,
    avg(CASE WHEN Sentiment = 'Negative' THEN 1.0 ELSE 0.0 END) AS eng_negative_sentiment_rate,
    avg(CASE WHEN Sentiment = 'Positive' THEN 1.0 ELSE 0.0 END) AS eng_positive_sentiment_rate,
    avg(CASE WHEN SLA_Breached = 'Yes' THEN 1.0 ELSE 0.0 END) AS eng_sla_breach_rate,
    avg(CASE WHEN Escalated_To_Manager = 'Yes' THEN 1.0 ELSE 0.0 END) AS eng_escalation_rate,
    avg(CASE WHEN Follow_Up_Required = 'Yes' THEN 1.0 ELSE 0.0 END) AS eng_follow_up_rate,
    avg(CASE WHEN Resolution_Status = 'Open' THEN 1.0 ELSE 0.0 END) AS eng_unresolved_rate,
    count(DISTINCT Event_Type) AS eng_distinct_event_types
  FROM e GROUP BY Customer_ID),
j AS (SELECT c.Customer_ID, c.Tenure_Months, c.Support_Tickets, c.Escalated_Tickets, ef.* EXCLUDE (Customer_ID)
      FROM c LEFT JOIN ef USING (Customer_ID))
SELECT Customer_ID,
  CASE WHEN Tenure_Months = 0 THEN NULL ELSE coalesce(eng_event_count, 0) / Tenure_Months END AS events_per_tenure_month,
  CASE WHEN Tenure_Months = 0 THEN NULL ELSE Support_Tickets / Tenure_Months END AS tickets_per_tenure_month,
  CASE WHEN Support_Tickets = 0 THEN NULL ELSE Escalated_Tickets / Support_Tickets END AS escalated_ticket_ratio,
  eng_positive_sentiment_rate - eng_negative_sentiment_rate AS engagement_quality_score
FROM j
