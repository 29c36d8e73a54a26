WITH a AS (SELECT Customer_ID, Geo_ID, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) = 1),
g AS (SELECT * FROM (SELECT *, row_number() OVER () AS _ord FROM geographies)
      QUALIFY row_number() OVER (PARTITION BY Geo_ID ORDER BY _ord) = 1)
SELECT c.Customer_ID, c.Geo_ID, g.Country, g.Market_Tier FROM c LEFT JOIN g ON c.Geo_ID = g.Geo_ID
