WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
g AS (SELECT * EXCLUDE (_ord, _rn) FROM (SELECT *, row_number() OVER (PARTITION BY Geo_ID ORDER BY _ord) AS _rn
           FROM (SELECT *, row_number() OVER () AS _ord FROM geographies)) WHERE _rn = 1),
i AS (SELECT * EXCLUDE (_ord, _rn) FROM (SELECT *, row_number() OVER (PARTITION BY Industry_ID ORDER BY _ord) AS _rn
           FROM (SELECT *, row_number() OVER () AS _ord FROM industries)) WHERE _rn = 1),
p AS (SELECT * EXCLUDE (_ord, _rn) FROM (SELECT *, row_number() OVER (PARTITION BY Product_ID ORDER BY _ord) AS _rn
           FROM (SELECT *, row_number() OVER () AS _ord FROM products)) WHERE _rn = 1)
SELECT c.Customer_ID, c.Account_Tier, c.Company_Size, c.Contract_Type, c.Tenure_Months, c.Health_Score, c.ACV_USD,
  c.Lifetime_Revenue_USD, c.Support_Tickets, c.CSAT_Score, c.NPS_Score, c.Renewal_Probability,
  i.Industry, i.Business_Model, g.Country, g.Continent, g.Market_Tier, p.SKU, p.Plan_Type, p.Module, p.Support_Level
FROM c LEFT JOIN g ON c.Geo_ID = g.Geo_ID LEFT JOIN i ON c.Industry_ID = i.Industry_ID
  LEFT JOIN p ON c.Product_ID = p.Product_ID
