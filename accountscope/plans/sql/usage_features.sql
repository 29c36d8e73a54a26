WITH u AS (SELECT DISTINCT * FROM usage_snapshots WHERE Customer_ID IS NOT NULL),
uf AS (
  SELECT Customer_ID, count(DISTINCT Snapshot_Month) AS usage_months_observed,
    avg(Daily_Active_Users) AS usage_mean_dau, avg(Monthly_Active_Users) AS usage_mean_mau,
    avg(Feature_Adoption_Pct) AS usage_mean_feature_adoption_pct, avg(API_Calls_Monthly) AS usage_mean_api_calls,
    avg(License_Utilization_Pct) AS usage_mean_license_utilization_pct, avg(Sessions_Total) AS usage_mean_sessions_total,
    avg(Avg_Session_Min) AS usage_mean_session_minutes, avg(Mobile_Sessions_Pct) AS usage_mean_mobile_sessions_pct,
    avg(Integrations_Active) AS usage_mean_integrations_active, avg(Automations_Triggered) AS usage_mean_automations,
    avg(Reports_Generated) AS usage_mean_reports, avg(Storage_Used_GB) AS usage_mean_storage_gb,
    avg(Errors_Logged) AS usage_mean_errors, avg(Uptime_Pct) AS usage_mean_uptime_pct
  FROM u GROUP BY Customer_ID)
SELECT * FROM uf
