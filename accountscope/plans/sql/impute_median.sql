WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
m AS (SELECT
  median(CAST(Geo_ID AS DOUBLE)) AS m_Geo_ID,
  median(CAST(Industry_ID AS DOUBLE)) AS m_Industry_ID,
  median(CAST(Product_ID AS DOUBLE)) AS m_Product_ID,
  median(CAST(Next_Quarter_Revenue_USD AS DOUBLE)) AS m_Next_Quarter_Revenue_USD,
  median(CAST(Tenure_Months AS DOUBLE)) AS m_Tenure_Months,
  median(CAST(Licenses_Purchased AS DOUBLE)) AS m_Licenses_Purchased,
  median(CAST(Daily_Active_Users AS DOUBLE)) AS m_Daily_Active_Users,
  median(CAST(Support_Tickets AS DOUBLE)) AS m_Support_Tickets,
  median(CAST(Escalated_Tickets AS DOUBLE)) AS m_Escalated_Tickets,
  median(CAST(ACV_USD AS DOUBLE)) AS m_ACV_USD,
  median(CAST(Lifetime_Revenue_USD AS DOUBLE)) AS m_Lifetime_Revenue_USD,
  median(CAST(Add_On_Revenue_USD AS DOUBLE)) AS m_Add_On_Revenue_USD,
  median(CAST(Payment_Delay_Days AS DOUBLE)) AS m_Payment_Delay_Days,
  median(CAST(Health_Score AS DOUBLE)) AS m_Health_Score,
  median(CAST(CSAT_Score AS DOUBLE)) AS m_CSAT_Score,
  median(CAST(NPS_Score AS DOUBLE)) AS m_NPS_Score,
  median(CAST(Renewal_Probability AS DOUBLE)) AS m_Renewal_Probability,
  median(CAST(Feature_Adoption_Pct AS DOUBLE)) AS m_Feature_Adoption_Pct,
  median(CAST(Discount_Pct AS DOUBLE)) AS m_Discount_Pct,
  median(CAST(Employees AS DOUBLE)) AS m_Employees
FROM c)
SELECT Customer_ID, Churn
  , coalesce(CAST(Geo_ID AS DOUBLE), m_Geo_ID) AS Geo_ID
  , coalesce(CAST(Industry_ID AS DOUBLE), m_Industry_ID) AS Industry_ID
  , coalesce(CAST(Product_ID AS DOUBLE), m_Product_ID) AS Product_ID
  , coalesce(CAST(Next_Quarter_Revenue_USD AS DOUBLE), m_Next_Quarter_Revenue_USD) AS Next_Quarter_Revenue_USD
  , coalesce(CAST(Tenure_Months AS DOUBLE), m_Tenure_Months) AS Tenure_Months
  , coalesce(CAST(Licenses_Purchased AS DOUBLE), m_Licenses_Purchased) AS Licenses_Purchased
  , coalesce(CAST(Daily_Active_Users AS DOUBLE), m_Daily_Active_Users) AS Daily_Active_Users
  , coalesce(CAST(Support_Tickets AS DOUBLE), m_Support_Tickets) AS Support_Tickets
  , coalesce(CAST(Escalated_Tickets AS DOUBLE), m_Escalated_Tickets) AS Escalated_Tickets
  , coalesce(CAST(ACV_USD AS DOUBLE), m_ACV_USD) AS ACV_USD
  , coalesce(CAST(Lifetime_Revenue_USD AS DOUBLE), m_Lifetime_Revenue_USD) AS Lifetime_Revenue_USD
  , coalesce(CAST(Add_On_Revenue_USD AS DOUBLE), m_Add_On_Revenue_USD) AS Add_On_Revenue_USD
  , coalesce(CAST(Payment_Delay_Days AS DOUBLE), m_Payment_Delay_Days) AS Payment_Delay_Days
  , coalesce(CAST(Health_Score AS DOUBLE), m_Health_Score) AS Health_Score
  , coalesce(CAST(CSAT_Score AS DOUBLE), m_CSAT_Score) AS CSAT_Score
  , coalesce(CAST(NPS_Score AS DOUBLE), m_NPS_Score) AS NPS_Score
  , coalesce(CAST(Renewal_Probability AS DOUBLE), m_Renewal_Probability) AS Renewal_Probability
  , coalesce(CAST(Feature_Adoption_Pct AS DOUBLE), m_Feature_Adoption_Pct) AS Feature_Adoption_Pct
  , coalesce(CAST(Discount_Pct AS DOUBLE), m_Discount_Pct) AS Discount_Pct
  , coalesce(CAST(Employees AS DOUBLE), m_Employees) AS Employees
FROM c CROSS JOIN m
