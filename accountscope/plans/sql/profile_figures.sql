WITH tok AS (
  SELECT Briefing_ID, unnest(regexp_extract_all(Profile_Json, '"(?:[^"\\]|\\.)*"|-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null', 0)) AS t
  FROM briefings),
num AS (SELECT Briefing_ID, abs(TRY_CAST(t AS DOUBLE)) AS x FROM tok WHERE regexp_matches(t, '^-?[0-9]')),
f AS (SELECT Briefing_ID, x * m AS v FROM num CROSS JOIN (SELECT unnest([1.0 / 12.0, 1.0 / 4.0, 1.0 / 3.0, 3.0 / 4.0, 1.0, 4.0 / 3.0, 3.0, 4.0, 12.0]) AS m) WHERE x IS NOT NULL)
SELECT b.Briefing_ID, coalesce(list_sort(list_distinct(list(f.v) FILTER (WHERE f.v IS NOT NULL))), []::DOUBLE[]) AS figures
FROM briefings b LEFT JOIN f USING (Briefing_ID) GROUP BY b.Briefing_ID
