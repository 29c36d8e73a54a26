SELECT Fiscal_Quarter,
  CASE WHEN regexp_full_match(Fiscal_Quarter, 'Q[1-4]-[0-9]{4}')
       THEN CAST(substr(Fiscal_Quarter, 4, 4) AS INTEGER) * 100 + CAST(substr(Fiscal_Quarter, 2, 1) AS INTEGER) END AS quarter_key,
  regexp_full_match(Fiscal_Quarter, 'Q[1-4]-[0-9]{4}') AS is_valid
FROM (SELECT DISTINCT Fiscal_Quarter FROM billing_transactions WHERE Fiscal_Quarter IS NOT NULL)
