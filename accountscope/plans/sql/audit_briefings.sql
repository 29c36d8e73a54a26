WITH z AS (
  SELECT Briefing_ID, unnest(list_zip(
    regexp_extract_all(Body, '\$([0-9,]+)(\.[0-9]+)?([kKmM])?([^A-Za-z]|$)', 1),
    regexp_extract_all(Body, '\$([0-9,]+)(\.[0-9]+)?([kKmM])?([^A-Za-z]|$)', 2),
    regexp_extract_all(Body, '\$([0-9,]+)(\.[0-9]+)?([kKmM])?([^A-Za-z]|$)', 3))) AS t
  FROM briefings),
v AS (
  SELECT Briefing_ID, TRY_CAST(replace(t[1], ',', '') || coalesce(t[2], '') AS DOUBLE)
         * CASE WHEN lower(coalesce(t[3], '')) = 'k' THEN 1000.0 WHEN lower(coalesce(t[3], '')) = 'm' THEN 1000000.0 ELSE 1.0 END AS amount
  FROM z WHERE regexp_matches(t[1], '[0-9]')),
amt AS (SELECT Briefing_ID, list_distinct(list(amount) FILTER (WHERE amount IS NOT NULL)) AS a FROM v GROUP BY Briefing_ID),
tok AS (
  SELECT Briefing_ID, unnest(regexp_extract_all(Profile_Json, '"(?:[^"\\]|\\.)*"|-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null', 0)) AS t
  FROM briefings),
num AS (SELECT Briefing_ID, abs(TRY_CAST(t AS DOUBLE)) AS x FROM tok WHERE regexp_matches(t, '^-?[0-9]')),
f AS (SELECT Briefing_ID, x * m AS v FROM num CROSS JOIN (SELECT unnest([1.0 / 12.0, 1.0 / 4.0, 1.0 / 3.0, 3.0 / 4.0, 1.0, 4.0 / 3.0, 3.0, 4.0, 12.0]) AS m) WHERE x IS NOT NULL),
q AS (SELECT Briefing_ID, unnest(a) AS q FROM amt),
flag AS (SELECT q.Briefing_ID, q.q FROM q WHERE NOT EXISTS (
   SELECT 1 FROM f WHERE f.Briefing_ID = q.Briefing_ID AND abs(q.q - f.v) <= greatest(1.0, 0.01 * f.v))),
rv AS (SELECT Briefing_ID, list_sort(list(q)) AS r FROM flag GROUP BY Briefing_ID),
per AS (
SELECT b.Briefing_ID, b.Customer_ID AS customer_id, CAST(coalesce(len(amt.a), 0) AS INTEGER) AS currency_figures_quoted,
  CAST(coalesce(len(amt.a), 0) - coalesce(len(rv.r), 0) AS INTEGER) AS figures_traced_to_profile,
  coalesce(rv.r, []::DOUBLE[]) AS figures_requiring_review, coalesce(len(rv.r), 0) = 0 AS fully_traceable, b.Finish_Reason
FROM briefings b LEFT JOIN amt USING (Briefing_ID) LEFT JOIN rv USING (Briefing_ID))
SELECT * EXCLUDE (Finish_Reason) FROM per
