WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1),
long AS (
SELECT Churn, 'Health_Score' AS feature, CAST(Health_Score AS DOUBLE) AS v FROM c WHERE Health_Score IS NOT NULL
UNION ALL
SELECT Churn, 'Feature_Adoption_Pct' AS feature, CAST(Feature_Adoption_Pct AS DOUBLE) AS v FROM c WHERE Feature_Adoption_Pct IS NOT NULL
UNION ALL
SELECT Churn, 'Payment_Delay_Days' AS feature, CAST(Payment_Delay_Days AS DOUBLE) AS v FROM c WHERE Payment_Delay_Days IS NOT NULL
UNION ALL
SELECT Churn, 'Support_Tickets' AS feature, CAST(Support_Tickets AS DOUBLE) AS v FROM c WHERE Support_Tickets IS NOT NULL
),
st AS (SELECT Churn, feature, avg(v) AS mean, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM long GROUP BY Churn, feature)
SELECT CAST(st.Churn AS INTEGER) AS churn, st.feature, mean, q1, median, q3, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker, max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker FROM st JOIN long USING (Churn, feature) GROUP BY ALL
