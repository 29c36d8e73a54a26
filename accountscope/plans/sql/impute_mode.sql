WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
long AS (
  SELECT 'Cluster_Label' AS k, Cluster_Label AS v FROM c WHERE Cluster_Label IS NOT NULL
  UNION ALL
  SELECT 'Account_Tier' AS k, Account_Tier AS v FROM c WHERE Account_Tier IS NOT NULL
  UNION ALL
  SELECT 'Company_Size' AS k, Company_Size AS v FROM c WHERE Company_Size IS NOT NULL
  UNION ALL
  SELECT 'Contract_Type' AS k, Contract_Type AS v FROM c WHERE Contract_Type IS NOT NULL
  UNION ALL
  SELECT 'Renewal_Risk_Flag' AS k, Renewal_Risk_Flag AS v FROM c WHERE Renewal_Risk_Flag IS NOT NULL
  UNION ALL
  SELECT 'Price_Sensitivity' AS k, Price_Sensitivity AS v FROM c WHERE Price_Sensitivity IS NOT NULL
  UNION ALL
  SELECT 'Executive_Sponsor' AS k, Executive_Sponsor AS v FROM c WHERE Executive_Sponsor IS NOT NULL
  UNION ALL
  SELECT 'Onboarding_Completed' AS k, Onboarding_Completed AS v FROM c WHERE Onboarding_Completed IS NOT NULL
  UNION ALL
  SELECT 'Competitor_Mentioned' AS k, Competitor_Mentioned AS v FROM c WHERE Competitor_Mentioned IS NOT NULL
),
cnt AS (SELECT k, v, count(*) AS n FROM long GROUP BY k, v),
best AS (SELECT k, v FROM (SELECT k, v, row_number() OVER (PARTITION BY k ORDER BY n DESC, v ASC) AS r FROM cnt) WHERE r = 1)
SELECT Customer_ID
  , coalesce(Cluster_Label, (SELECT v FROM best WHERE k = 'Cluster_Label'), 'Unknown') AS Cluster_Label
  , coalesce(Account_Tier, (SELECT v FROM best WHERE k = 'Account_Tier'), 'Unknown') AS Account_Tier
  , coalesce(Company_Size, (SELECT v FROM best WHERE k = 'Company_Size'), 'Unknown') AS Company_Size
  , coalesce(Contract_Type, (SELECT v FROM best WHERE k = 'Contract_Type'), 'Unknown') AS Contract_Type
  , coalesce(Renewal_Risk_Flag, (SELECT v FROM best WHERE k = 'Renewal_Risk_Flag'), 'Unknown') AS Renewal_Risk_Flag
  , coalesce(Price_Sensitivity, (SELECT v FROM best WHERE k = 'Price_Sensitivity'), 'Unknown') AS Price_Sensitivity
  , coalesce(Executive_Sponsor, (SELECT v FROM best WHERE k = 'Executive_Sponsor'), 'Unknown') AS Executive_Sponsor
  , coalesce(Onboarding_Completed, (SELECT v FROM best WHERE k = 'Onboarding_Completed'), 'Unknown') AS Onboarding_Completed
  , coalesce(Competitor_Mentioned, (SELECT v FROM best WHERE k = 'Competitor_Mentioned'), 'Unknown') AS Competitor_Mentioned
FROM c
