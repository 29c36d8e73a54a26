WITH u AS (
  SELECT DISTINCT * FROM usage_snapshots
  WHERE regexp_full_match(Snapshot_Month, '[0-9]{4}-(0[1-9]|1[0-2])') AND Snapshot_Month >= '2022'),
l AS (
  SELECT CASE WHEN Snapshot_Month < '2023' THEN '2022' ELSE Snapshot_Month END AS p, measure, v
  FROM u UNPIVOT INCLUDE NULLS (v FOR measure IN (Daily_Active_Users, Monthly_Active_Users, Feature_Adoption_Pct, API_Calls_Monthly,
    License_Utilization_Pct, Sessions_Total, Avg_Session_Min, Mobile_Sessions_Pct, Integrations_Active,
    Automations_Triggered, Reports_Generated, Storage_Used_GB, Errors_Logged, Uptime_Pct))),
ranked AS (
  SELECT measure, v, row_number() OVER (PARTITION BY measure ORDER BY v) AS r, count(*) OVER (PARTITION BY measure) AS n
  FROM l WHERE p = '2022' AND v IS NOT NULL),
cuts AS (SELECT measure, i, min(v) AS cut FROM ranked, range(1, 10) t(i) WHERE 10 * r >= i * n GROUP BY measure, i),
binned AS (
  SELECT p, l.measure, CASE WHEN v IS NULL THEN 10 ELSE (SELECT count(*) FROM cuts c WHERE c.measure = l.measure AND c.cut < v) END AS bin
  FROM l),
sizes AS (SELECT p, measure, count(*) AS n FROM l GROUP BY ALL),
shares AS (
  SELECT s.p, s.measure, s.n, t.i AS bin, greatest(count(b.bin) / s.n, 0.0001) AS share
  FROM sizes s CROSS JOIN range(0, 11) t(i) LEFT JOIN binned b ON b.p = s.p AND b.measure = s.measure AND b.bin = t.i
  GROUP BY s.p, s.measure, s.n, t.i)
SELECT c.p AS snapshot_month, c.measure, c.n AS month_rows, sum((c.share - b.share) * ln(c.share / b.share)) AS psi,
  sum((c.share - b.share) * ln(c.share / b.share)) > 0.2 AS retrain
FROM shares c LEFT JOIN shares b ON b.p = '2022' AND b.measure = c.measure AND b.bin = c.bin
WHERE c.p <> '2022' GROUP BY c.p, c.measure, c.n
