WITH billed AS (
  SELECT *, CAST(Fiscal_Quarter[4:7] AS INT) * 4 + CAST(Fiscal_Quarter[2:2] AS INT) AS q
  FROM (SELECT DISTINCT * FROM billing_transactions
        WHERE Customer_ID IS NOT NULL AND regexp_full_match(Fiscal_Quarter, 'Q[1-4]-[0-9]{4}'))),
quarters AS (SELECT DISTINCT Fiscal_Quarter, q FROM billed WHERE q >= (SELECT min(q) + 7 FROM billed)),
years AS (
  SELECT t.Fiscal_Quarter, Customer_ID,
    coalesce(sum(Net_Revenue_USD) FILTER (t.q - billed.q < 4), 0) AS n,
    coalesce(sum(Net_Revenue_USD) FILTER (t.q - billed.q >= 4), 0) AS b
  FROM billed JOIN quarters t ON t.q - billed.q BETWEEN 0 AND 7 GROUP BY ALL),
moved AS (SELECT Fiscal_Quarter, if(n < 0.01, 0, n) AS n, if(b < 0.01, 0, b) AS b FROM years),
bridge AS (
  SELECT Fiscal_Quarter, sum(b) AS opening_usd, coalesce(sum(n) FILTER (b = 0), 0) AS new_usd,
    coalesce(sum(n - b) FILTER (b > 0 AND n > b), 0) AS expansion_usd,
    coalesce(sum(b - n) FILTER (n > 0 AND n < b), 0) AS contraction_usd,
    coalesce(sum(b) FILTER (n = 0), 0) AS lost_usd, sum(n) AS closing_usd,
    count(*) FILTER (b > 0) AS opening_customers, count(*) FILTER (b > 0 AND n = 0) AS lost_customers
  FROM moved GROUP BY ALL)
SELECT *, if(opening_usd = 0, NULL, (closing_usd - new_usd) / opening_usd) AS net_retention,
  if(opening_usd = 0, NULL, (opening_usd - contraction_usd - lost_usd) / opening_usd) AS gross_retention
FROM bridge
