SELECT * FROM (
SELECT 'accounts' AS table_name, count(*) AS rows, CAST(34 AS INTEGER) AS columns, count(DISTINCT Customer_ID) AS distinct_customers, count(*) FILTER (WHERE Customer_ID IS NULL) + count(*) FILTER (WHERE Geo_ID IS NULL) + count(*) FILTER (WHERE Industry_ID IS NULL) + count(*) FILTER (WHERE Product_ID IS NULL) + count(*) FILTER (WHERE Churn IS NULL) + count(*) FILTER (WHERE Next_Quarter_Revenue_USD IS NULL) + count(*) FILTER (WHERE Contract_Start_Date IS NULL) + count(*) FILTER (WHERE Contract_End_Date IS NULL) + count(*) FILTER (WHERE CSM_Name IS NULL) + count(*) FILTER (WHERE Cluster_Label IS NULL) + count(*) FILTER (WHERE Tenure_Months IS NULL) + count(*) FILTER (WHERE Licenses_Purchased IS NULL) + count(*) FILTER (WHERE Daily_Active_Users IS NULL) + count(*) FILTER (WHERE Support_Tickets IS NULL) + count(*) FILTER (WHERE Escalated_Tickets IS NULL) + count(*) FILTER (WHERE ACV_USD IS NULL) + count(*) FILTER (WHERE Lifetime_Revenue_USD IS NULL) + count(*) FILTER (WHERE Add_On_Revenue_USD IS NULL) + count(*) FILTER (WHERE Payment_Delay_Days IS NULL) + count(*) FILTER (WHERE Health_Score IS NULL) + count(*) FILTER (WHERE CSAT_Score IS NULL) + count(*) FILTER (WHERE NPS_Score IS NULL) + count(*) FILTER (WHERE Renewal_Probability IS NULL) + count(*) FILTER (WHERE Account_Tier IS NULL) + count(*) FILTER (WHERE Company_Size IS NULL) + count(*) FILTER (WHERE Contract_Type IS NULL) + count(*) FILTER (WHERE Renewal_Risk_Flag IS NULL) + count(*) FILTER (WHERE Price_Sensitivity IS NULL) + count(*) FILTER (WHERE Feature_Adoption_Pct IS NULL) + count(*) FILTER (WHERE Discount_Pct IS NULL) + count(*) FILTER (WHERE Employees IS NULL) + count(*) FILTER (WHERE Executive_Sponsor IS NULL) + count(*) FILTER (WHERE Onboarding_Completed IS NULL) + count(*) FILTER (WHERE Competitor_Mentioned IS NULL) AS missing_cells, count(*) - count(DISTINCT Customer_ID) - count(*) FILTER (WHERE Customer_ID IS NULL) AS repeated_keys FROM accounts
UNION ALL
SELECT 'billing_transactions' AS table_name, count(*) AS rows, CAST(12 AS INTEGER) AS columns, count(DISTINCT Customer_ID) AS distinct_customers, count(*) FILTER (WHERE Transaction_ID IS NULL) + count(*) FILTER (WHERE Customer_ID IS NULL) + count(*) FILTER (WHERE Fiscal_Quarter IS NULL) + count(*) FILTER (WHERE Transaction_Type IS NULL) + count(*) FILTER (WHERE Net_Revenue_USD IS NULL) + count(*) FILTER (WHERE Total_Billed_USD IS NULL) + count(*) FILTER (WHERE Add_On_Revenue_USD IS NULL) + count(*) FILTER (WHERE Discount_Pct IS NULL) + count(*) FILTER (WHERE Payment_Delay_Days IS NULL) + count(*) FILTER (WHERE Auto_Renewal IS NULL) + count(*) FILTER (WHERE Payment_Status IS NULL) + count(*) FILTER (WHERE Loaded_At IS NULL) AS missing_cells, CAST(NULL AS BIGINT) AS repeated_keys FROM billing_transactions
UNION ALL
SELECT 'usage_snapshots' AS table_name, count(*) AS rows, CAST(17 AS INTEGER) AS columns, count(DISTINCT Customer_ID) AS distinct_customers, count(*) FILTER (WHERE Customer_ID IS NULL) + count(*) FILTER (WHERE Snapshot_Month IS NULL) + count(*) FILTER (WHERE Daily_Active_Users IS NULL) + count(*) FILTER (WHERE Monthly_Active_Users IS NULL) + count(*) FILTER (WHERE Feature_Adoption_Pct IS NULL) + count(*) FILTER (WHERE API_Calls_Monthly IS NULL) + count(*) FILTER (WHERE License_Utilization_Pct IS NULL) + count(*) FILTER (WHERE Sessions_Total IS NULL) + count(*) FILTER (WHERE Avg_Session_Min IS NULL) + count(*) FILTER (WHERE Mobile_Sessions_Pct IS NULL) + count(*) FILTER (WHERE Integrations_Active IS NULL) + count(*) FILTER (WHERE Automations_Triggered IS NULL) + count(*) FILTER (WHERE Reports_Generated IS NULL) + count(*) FILTER (WHERE Storage_Used_GB IS NULL) + count(*) FILTER (WHERE Errors_Logged IS NULL) + count(*) FILTER (WHERE Uptime_Pct IS NULL) + count(*) FILTER (WHERE Loaded_At IS NULL) AS missing_cells, CAST(NULL AS BIGINT) AS repeated_keys FROM usage_snapshots
UNION ALL
SELECT 'engagement_log' AS table_name, count(*) AS rows, CAST(12 AS INTEGER) AS columns, count(DISTINCT Customer_ID) AS distinct_customers, count(*) FILTER (WHERE Engagement_Event_ID IS NULL) + count(*) FILTER (WHERE Customer_ID IS NULL) + count(*) FILTER (WHERE Event_Type IS NULL) + count(*) FILTER (WHERE Score IS NULL) + count(*) FILTER (WHERE Resolution_Days IS NULL) + count(*) FILTER (WHERE Sentiment IS NULL) + count(*) FILTER (WHERE SLA_Breached IS NULL) + count(*) FILTER (WHERE Escalated_To_Manager IS NULL) + count(*) FILTER (WHERE Follow_Up_Required IS NULL) + count(*) FILTER (WHERE Resolution_Status IS NULL) + count(*) FILTER (WHERE Logged_At IS NULL) + count(*) FILTER (WHERE Loaded_At IS NULL) AS missing_cells, CAST(NULL AS BIGINT) AS repeated_keys FROM engagement_log
UNION ALL
SELECT 'geographies' AS table_name, count(*) AS rows, CAST(12 AS INTEGER) AS columns, CAST(NULL AS BIGINT) AS distinct_customers, count(*) FILTER (WHERE Geo_ID IS NULL) + count(*) FILTER (WHERE Continent IS NULL) + count(*) FILTER (WHERE Subregion IS NULL) + count(*) FILTER (WHERE Country IS NULL) + count(*) FILTER (WHERE ISO2 IS NULL) + count(*) FILTER (WHERE City IS NULL) + count(*) FILTER (WHERE Currency IS NULL) + count(*) FILTER (WHERE FX_Rate_To_USD IS NULL) + count(*) FILTER (WHERE Market_Tier IS NULL) + count(*) FILTER (WHERE GDP_Per_Capita_USD IS NULL) + count(*) FILTER (WHERE SaaS_Maturity IS NULL) + count(*) FILTER (WHERE Country_Weight IS NULL) AS missing_cells, count(*) - count(DISTINCT Geo_ID) - count(*) FILTER (WHERE Geo_ID IS NULL) AS repeated_keys FROM geographies
UNION ALL
SELECT 'industries' AS table_name, count(*) AS rows, CAST(8 AS INTEGER) AS columns, CAST(NULL AS BIGINT) AS distinct_customers, count(*) FILTER (WHERE Industry_ID IS NULL) + count(*) FILTER (WHERE Industry IS NULL) + count(*) FILTER (WHERE Domain IS NULL) + count(*) FILTER (WHERE Business_Model IS NULL) + count(*) FILTER (WHERE Regulatory_Complexity IS NULL) + count(*) FILTER (WHERE Sector IS NULL) + count(*) FILTER (WHERE Relative_Churn_Risk IS NULL) + count(*) FILTER (WHERE Weight IS NULL) AS missing_cells, count(*) - count(DISTINCT Industry_ID) - count(*) FILTER (WHERE Industry_ID IS NULL) AS repeated_keys FROM industries
UNION ALL
SELECT 'products' AS table_name, count(*) AS rows, CAST(10 AS INTEGER) AS columns, CAST(NULL AS BIGINT) AS distinct_customers, count(*) FILTER (WHERE Product_ID IS NULL) + count(*) FILTER (WHERE SKU IS NULL) + count(*) FILTER (WHERE Plan_Type IS NULL) + count(*) FILTER (WHERE Module IS NULL) + count(*) FILTER (WHERE Base_Monthly_Price_USD IS NULL) + count(*) FILTER (WHERE Included_Licenses IS NULL) + count(*) FILTER (WHERE API_Limit_Monthly IS NULL) + count(*) FILTER (WHERE SLA_Uptime_Pct IS NULL) + count(*) FILTER (WHERE Support_Level IS NULL) + count(*) FILTER (WHERE AI_Features_Included IS NULL) AS missing_cells, count(*) - count(DISTINCT Product_ID) - count(*) FILTER (WHERE Product_ID IS NULL) AS repeated_keys FROM products
)
