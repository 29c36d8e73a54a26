WITH z AS (
  SELECT Briefing_ID, unnest(list_zip(
    regexp_extract_all(Body, '\$([0-9,]+)(\.[0-9]+)?([kKmM])?([^A-Za-z]|$)', 1),
    regexp_extract_all(Body, '\$([0-9,]+)(\.[0-9]+)?([kKmM])?([^A-Za-z]|$)', 2),
    regexp_extract_all(Body, '\$([0-9,]+)(\.[0-9]+)?([kKmM])?([^A-Za-z]|$)', 3))) AS t
  FROM briefings),
v AS (
  SELECT Briefing_ID, TRY_CAST(replace(t[1], ',', '') || coalesce(t[2], '') AS DOUBLE)
         * CASE WHEN lower(coalesce(t[3], '')) = 'k' THEN 1000.0 WHEN lower(coalesce(t[3], '')) = 'm' THEN 1000000.0 ELSE 1.0 END AS amount
  FROM z WHERE regexp_matches(t[1], '[0-9]'))
SELECT b.Briefing_ID, coalesce(list_sort(list_distinct(list(v.amount) FILTER (WHERE v.amount IS NOT NULL))), []::DOUBLE[]) AS amounts
FROM briefings b LEFT JOIN v USING (Briefing_ID) GROUP BY b.Briefing_ID
