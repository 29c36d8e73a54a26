WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
t AS (SELECT DISTINCT * FROM billing_transactions WHERE Customer_ID IS NOT NULL),
tf AS (
  SELECT Customer_ID,
    count(Transaction_ID) AS txn_count,
    count(*) FILTER (WHERE Transaction_Type = 'Renewal') AS txn_renewal_count,
    coalesce(sum(Net_Revenue_USD), 0) AS txn_total_revenue_usd,
    avg(Net_Revenue_USD) AS txn_mean_revenue_usd,
    coalesce(sum(Total_Billed_USD), 0) AS txn_total_billed_usd,
    coalesce(sum(Add_On_Revenue_USD), 0) AS txn_addon_revenue_usd,
    avg(Discount_Pct) AS txn_mean_discount_pct,
    avg(Payment_Delay_Days) AS txn_mean_payment_delay_days,
    max(Payment_Delay_Days) AS txn_max_payment_delay_days,
    avg(CASE WHEN Auto_Renewal = 'Yes' THEN 1.0 ELSE 0.0 END) AS txn_auto_renewal_rate,
    1 - avg(CASE WHEN Payment_Status = 'Paid' THEN 1.0 ELSE 0.0 END) AS txn_failed_payment_rate
  FROM t GROUP BY Customer_ID),
q AS (
  SELECT Customer_ID, Fiscal_Quarter,
    CAST(substr(Fiscal_Quarter, 4, 4) AS INTEGER) * 100 + CAST(substr(Fiscal_Quarter, 2, 1) AS INTEGER) AS quarter_key,
    coalesce(sum(Net_Revenue_USD), 0) AS net_revenue_usd
  FROM t WHERE regexp_full_match(Fiscal_Quarter, 'Q[1-4]-[0-9]{4}')
  GROUP BY Customer_ID, Fiscal_Quarter),
qp AS (
  SELECT Customer_ID,
    avg(net_revenue_usd) AS quarterly_revenue_mean,
    stddev_samp(net_revenue_usd) AS quarterly_revenue_std,
    max(net_revenue_usd) AS quarterly_revenue_max,
    min(net_revenue_usd) AS quarterly_revenue_min,
    arg_max(net_revenue_usd, quarter_key) AS quarterly_revenue_last,
    count(*) AS active_quarters,
    CASE WHEN avg(net_revenue_usd) = 0 THEN NULL
         ELSE arg_max(net_revenue_usd, quarter_key) / avg(net_revenue_usd) END AS quarterly_revenue_growth_ratio
  FROM q GROUP BY Customer_ID),
u AS (SELECT DISTINCT * FROM usage_snapshots WHERE Customer_ID IS NOT NULL),
uf AS (
  SELECT Customer_ID, count(DISTINCT Snapshot_Month) AS usage_months_observed,
    avg(Daily_Active_Users) AS usage_mean_dau, avg(Monthly_Active_Users) AS usage_mean_mau,
    avg(Feature_Adoption_Pct) AS usage_mean_feature_adoption_pct, avg(API_Calls_Monthly) AS usage_mean_api_calls,
    avg(License_Utilization_Pct) AS usage_mean_license_utilization_pct, avg(Sessions_Total) AS usage_mean_sessions_total,
    avg(Avg_Session_Min) AS usage_mean_session_minutes, avg(Mobile_Sessions_Pct) AS usage_mean_mobile_sessions_pct,
    avg(Integrations_Active) AS usage_mean_integrations_active, avg(Automations_Triggered) AS usage_mean_automations,
    avg(Reports_Generated) AS usage_mean_reports, avg(Storage_Used_GB) AS usage_mean_storage_gb,
    avg(Errors_Logged) AS usage_mean_errors, avg(Uptime_Pct) AS usage_mean_uptime_pct
  FROM u GROUP BY Customer_ID),
uo AS (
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
    CASE WHEN _all = 0 THEN NULL ELSE usage_recent_mau / _all END AS usage_trend_ratio FROM ut),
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
  FROM e GROUP BY Customer_ID)
SELECT c.Customer_ID, tf.* EXCLUDE (Customer_ID), qp.* EXCLUDE (Customer_ID), uf.* EXCLUDE (Customer_ID),
  trend.* EXCLUDE (Customer_ID), ef.* EXCLUDE (Customer_ID)
FROM c LEFT JOIN tf USING (Customer_ID) LEFT JOIN qp USING (Customer_ID) LEFT JOIN uf USING (Customer_ID)
  LEFT JOIN trend USING (Customer_ID) LEFT JOIN ef USING (Customer_ID)
