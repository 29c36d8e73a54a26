WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
d AS (SELECT Customer_ID, Tenure_Months,
  CASE WHEN regexp_full_match(Contract_Start_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(Contract_Start_Date, '%Y-%m-%d') AS DATE) END AS s,
  CASE WHEN regexp_full_match(Contract_End_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(Contract_End_Date, '%Y-%m-%d') AS DATE) END AS e
  FROM c),
r AS (SELECT max(e) AS ref FROM d)
SELECT Customer_ID, CAST(datediff('day', s, e) AS INTEGER) AS contract_duration_days,
  CAST(datediff('day', s, ref) AS INTEGER) AS tenure_days, CAST(datediff('day', ref, e) AS INTEGER) AS days_to_contract_end,
  Tenure_Months / 12.0 AS tenure_years
FROM d CROSS JOIN r
