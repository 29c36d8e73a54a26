WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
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
j AS (SELECT c.Customer_ID, c.Support_Tickets, c.Licenses_Purchased, c.Daily_Active_Users, uf.* EXCLUDE (Customer_ID)
      FROM c LEFT JOIN uf USING (Customer_ID))
SELECT Customer_ID,
  CASE WHEN usage_mean_mau = 0 THEN NULL ELSE usage_mean_sessions_total / usage_mean_mau * usage_mean_session_minutes END AS usage_intensity_score,
  CASE WHEN usage_mean_mau = 0 THEN NULL ELSE usage_mean_dau / usage_mean_mau END AS dau_mau_ratio,
  CASE WHEN usage_mean_mau = 0 THEN NULL ELSE usage_mean_automations / usage_mean_mau END AS automation_density,
  CASE WHEN usage_mean_mau = 0 THEN NULL ELSE Support_Tickets / usage_mean_mau END AS support_dependency_score,
  CASE WHEN usage_mean_sessions_total = 0 THEN NULL ELSE usage_mean_errors / usage_mean_sessions_total END AS error_rate_per_session,
  CASE WHEN Licenses_Purchased = 0 THEN NULL ELSE usage_mean_api_calls / Licenses_Purchased END AS api_calls_per_license,
  CASE WHEN Licenses_Purchased = 0 THEN NULL ELSE Daily_Active_Users / Licenses_Purchased END AS active_user_per_license
FROM j
