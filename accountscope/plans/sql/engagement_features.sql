WITH e AS (SELECT DISTINCT * FROM engagement_log WHERE Customer_ID IS NOT NULL),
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
  FROM e GROUP BY Customer_ID)
SELECT * FROM ef
