WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1)
SELECT * FROM (
SELECT 'Health_Score' AS feature_a, 'Health_Score' AS feature_b, CASE WHEN count(*) FILTER (WHERE Health_Score IS NOT NULL AND Health_Score IS NOT NULL) >= 2 AND isfinite(corr(CAST(Health_Score AS DOUBLE), CAST(Health_Score AS DOUBLE))) THEN corr(CAST(Health_Score AS DOUBLE), CAST(Health_Score AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Health_Score' AS feature_a, 'Feature_Adoption_Pct' AS feature_b, CASE WHEN count(*) FILTER (WHERE Health_Score IS NOT NULL AND Feature_Adoption_Pct IS NOT NULL) >= 2 AND isfinite(corr(CAST(Health_Score AS DOUBLE), CAST(Feature_Adoption_Pct AS DOUBLE))) THEN corr(CAST(Health_Score AS DOUBLE), CAST(Feature_Adoption_Pct AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Health_Score' AS feature_a, 'Payment_Delay_Days' AS feature_b, CASE WHEN count(*) FILTER (WHERE Health_Score IS NOT NULL AND Payment_Delay_Days IS NOT NULL) >= 2 AND isfinite(corr(CAST(Health_Score AS DOUBLE), CAST(Payment_Delay_Days AS DOUBLE))) THEN corr(CAST(Health_Score AS DOUBLE), CAST(Payment_Delay_Days AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Health_Score' AS feature_a, 'Support_Tickets' AS feature_b, CASE WHEN count(*) FILTER (WHERE Health_Score IS NOT NULL AND Support_Tickets IS NOT NULL) >= 2 AND isfinite(corr(CAST(Health_Score AS DOUBLE), CAST(Support_Tickets AS DOUBLE))) THEN corr(CAST(Health_Score AS DOUBLE), CAST(Support_Tickets AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Health_Score' AS feature_a, 'ACV_USD' AS feature_b, CASE WHEN count(*) FILTER (WHERE Health_Score IS NOT NULL AND ACV_USD IS NOT NULL) >= 2 AND isfinite(corr(CAST(Health_Score AS DOUBLE), CAST(ACV_USD AS DOUBLE))) THEN corr(CAST(Health_Score AS DOUBLE), CAST(ACV_USD AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Health_Score' AS feature_a, 'NPS_Score' AS feature_b, CASE WHEN count(*) FILTER (WHERE Health_Score IS NOT NULL AND NPS_Score IS NOT NULL) >= 2 AND isfinite(corr(CAST(Health_Score AS DOUBLE), CAST(NPS_Score AS DOUBLE))) THEN corr(CAST(Health_Score AS DOUBLE), CAST(NPS_Score AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Health_Score' AS feature_a, 'Churn' AS feature_b, CASE WHEN count(*) FILTER (WHERE Health_Score IS NOT NULL AND Churn IS NOT NULL) >= 2 AND isfinite(corr(CAST(Health_Score AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Health_Score AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Feature_Adoption_Pct' AS feature_a, 'Health_Score' AS feature_b, CASE WHEN count(*) FILTER (WHERE Feature_Adoption_Pct IS NOT NULL AND Health_Score IS NOT NULL) >= 2 AND isfinite(corr(CAST(Feature_Adoption_Pct AS DOUBLE), CAST(Health_Score AS DOUBLE))) THEN corr(CAST(Feature_Adoption_Pct AS DOUBLE), CAST(Health_Score AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Feature_Adoption_Pct' AS feature_a, 'Feature_Adoption_Pct' AS feature_b, CASE WHEN count(*) FILTER (WHERE Feature_Adoption_Pct IS NOT NULL AND Feature_Adoption_Pct IS NOT NULL) >= 2 AND isfinite(corr(CAST(Feature_Adoption_Pct AS DOUBLE), CAST(Feature_Adoption_Pct AS DOUBLE))) THEN corr(CAST(Feature_Adoption_Pct AS DOUBLE), CAST(Feature_Adoption_Pct AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Feature_Adoption_Pct' AS feature_a, 'Payment_Delay_Days' AS feature_b, CASE WHEN count(*) FILTER (WHERE Feature_Adoption_Pct IS NOT NULL AND Payment_Delay_Days IS NOT NULL) >= 2 AND isfinite(corr(CAST(Feature_Adoption_Pct AS DOUBLE), CAST(Payment_Delay_Days AS DOUBLE))) THEN corr(CAST(Feature_Adoption_Pct AS DOUBLE), CAST(Payment_Delay_Days AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Feature_Adoption_Pct' AS feature_a, 'Support_Tickets' AS feature_b, CASE WHEN count(*) FILTER (WHERE Feature_Adoption_Pct IS NOT NULL AND Support_Tickets IS NOT NULL) >= 2 AND isfinite(corr(CAST(Feature_Adoption_Pct AS DOUBLE), CAST(Support_Tickets AS DOUBLE))) THEN corr(CAST(Feature_Adoption_Pct AS DOUBLE), CAST(Support_Tickets AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Feature_Adoption_Pct' AS feature_a, 'ACV_USD' AS feature_b, CASE WHEN count(*) FILTER (WHERE Feature_Adoption_Pct IS NOT NULL AND ACV_USD IS NOT NULL) >= 2 AND isfinite(corr(CAST(Feature_Adoption_Pct AS DOUBLE), CAST(ACV_USD AS DOUBLE))) THEN corr(CAST(Feature_Adoption_Pct AS DOUBLE), CAST(ACV_USD AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Feature_Adoption_Pct' AS feature_a, 'NPS_Score' AS feature_b, CASE WHEN count(*) FILTER (WHERE Feature_Adoption_Pct IS NOT NULL AND NPS_Score IS NOT NULL) >= 2 AND isfinite(corr(CAST(Feature_Adoption_Pct AS DOUBLE), CAST(NPS_Score AS DOUBLE))) THEN corr(CAST(Feature_Adoption_Pct AS DOUBLE), CAST(NPS_Score AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Feature_Adoption_Pct' AS feature_a, 'Churn' AS feature_b, CASE WHEN count(*) FILTER (WHERE Feature_Adoption_Pct IS NOT NULL AND Churn IS NOT NULL) >= 2 AND isfinite(corr(CAST(Feature_Adoption_Pct AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Feature_Adoption_Pct AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Payment_Delay_Days' AS feature_a, 'Health_Score' AS feature_b, CASE WHEN count(*) FILTER (WHERE Payment_Delay_Days IS NOT NULL AND Health_Score IS NOT NULL) >= 2 AND isfinite(corr(CAST(Payment_Delay_Days AS DOUBLE), CAST(Health_Score AS DOUBLE))) THEN corr(CAST(Payment_Delay_Days AS DOUBLE), CAST(Health_Score AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Payment_Delay_Days' AS feature_a, 'Feature_Adoption_Pct' AS feature_b, CASE WHEN count(*) FILTER (WHERE Payment_Delay_Days IS NOT NULL AND Feature_Adoption_Pct IS NOT NULL) >= 2 AND isfinite(corr(CAST(Payment_Delay_Days AS DOUBLE), CAST(Feature_Adoption_Pct AS DOUBLE))) THEN corr(CAST(Payment_Delay_Days AS DOUBLE), CAST(Feature_Adoption_Pct AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Payment_Delay_Days' AS feature_a, 'Payment_Delay_Days' AS feature_b, CASE WHEN count(*) FILTER (WHERE Payment_Delay_Days IS NOT NULL AND Payment_Delay_Days IS NOT NULL) >= 2 AND isfinite(corr(CAST(Payment_Delay_Days AS DOUBLE), CAST(Payment_Delay_Days AS DOUBLE))) THEN corr(CAST(Payment_Delay_Days AS DOUBLE), CAST(Payment_Delay_Days AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Payment_Delay_Days' AS feature_a, 'Support_Tickets' AS feature_b, CASE WHEN count(*) FILTER (WHERE Payment_Delay_Days IS NOT NULL AND Support_Tickets IS NOT NULL) >= 2 AND isfinite(corr(CAST(Payment_Delay_Days AS DOUBLE), CAST(Support_Tickets AS DOUBLE))) THEN corr(CAST(Payment_Delay_Days AS DOUBLE), CAST(Support_Tickets AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Payment_Delay_Days' AS feature_a, 'ACV_USD' AS feature_b, CASE WHEN count(*) FILTER (WHERE Payment_Delay_Days IS NOT NULL AND ACV_USD IS NOT NULL) >= 2 AND isfinite(corr(CAST(Payment_Delay_Days AS DOUBLE), CAST(ACV_USD AS DOUBLE))) THEN corr(CAST(Payment_Delay_Days AS DOUBLE), CAST(ACV_USD AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Payment_Delay_Days' AS feature_a, 'NPS_Score' AS feature_b, CASE WHEN count(*) FILTER (WHERE Payment_Delay_Days IS NOT NULL AND NPS_Score IS NOT NULL) >= 2 AND isfinite(corr(CAST(Payment_Delay_Days AS DOUBLE), CAST(NPS_Score AS DOUBLE))) THEN corr(CAST(Payment_Delay_Days AS DOUBLE), CAST(NPS_Score AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Payment_Delay_Days' AS feature_a, 'Churn' AS feature_b, CASE WHEN count(*) FILTER (WHERE Payment_Delay_Days IS NOT NULL AND Churn IS NOT NULL) >= 2 AND isfinite(corr(CAST(Payment_Delay_Days AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Payment_Delay_Days AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Support_Tickets' AS feature_a, 'Health_Score' AS feature_b, CASE WHEN count(*) FILTER (WHERE Support_Tickets IS NOT NULL AND Health_Score IS NOT NULL) >= 2 AND isfinite(corr(CAST(Support_Tickets AS DOUBLE), CAST(Health_Score AS DOUBLE))) THEN corr(CAST(Support_Tickets AS DOUBLE), CAST(Health_Score AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Support_Tickets' AS feature_a, 'Feature_Adoption_Pct' AS feature_b, CASE WHEN count(*) FILTER (WHERE Support_Tickets IS NOT NULL AND Feature_Adoption_Pct IS NOT NULL) >= 2 AND isfinite(corr(CAST(Support_Tickets AS DOUBLE), CAST(Feature_Adoption_Pct AS DOUBLE))) THEN corr(CAST(Support_Tickets AS DOUBLE), CAST(Feature_Adoption_Pct AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Support_Tickets' AS feature_a, 'Payment_Delay_Days' AS feature_b, CASE WHEN count(*) FILTER (WHERE Support_Tickets IS NOT NULL AND Payment_Delay_Days IS NOT NULL) >= 2 AND isfinite(corr(CAST(Support_Tickets AS DOUBLE), CAST(Payment_Delay_Days AS DOUBLE))) THEN corr(CAST(Support_Tickets AS DOUBLE), CAST(Payment_Delay_Days AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Support_Tickets' AS feature_a, 'Support_Tickets' AS feature_b, CASE WHEN count(*) FILTER (WHERE Support_Tickets IS NOT NULL AND Support_Tickets IS NOT NULL) >= 2 AND isfinite(corr(CAST(Support_Tickets AS DOUBLE), CAST(Support_Tickets AS DOUBLE))) THEN corr(CAST(Support_Tickets AS DOUBLE), CAST(Support_Tickets AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Support_Tickets' AS feature_a, 'ACV_USD' AS feature_b, CASE WHEN count(*) FILTER (WHERE Support_Tickets IS NOT NULL AND ACV_USD IS NOT NULL) >= 2 AND isfinite(corr(CAST(Support_Tickets AS DOUBLE), CAST(ACV_USD AS DOUBLE))) THEN corr(CAST(Support_Tickets AS DOUBLE), CAST(ACV_USD AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Support_Tickets' AS feature_a, 'NPS_Score' AS feature_b, CASE WHEN count(*) FILTER (WHERE Support_Tickets IS NOT NULL AND NPS_Score IS NOT NULL) >= 2 AND isfinite(corr(CAST(Support_Tickets AS DOUBLE), CAST(NPS_Score AS DOUBLE))) THEN corr(CAST(Support_Tickets AS DOUBLE), CAST(NPS_Score AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Support_Tickets' AS feature_a, 'Churn' AS feature_b, CASE WHEN count(*) FILTER (WHERE Support_Tickets IS NOT NULL AND Churn IS NOT NULL) >= 2 AND isfinite(corr(CAST(Support_Tickets AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Support_Tickets AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'ACV_USD' AS feature_a, 'Health_Score' AS feature_b, CASE WHEN count(*) FILTER (WHERE ACV_USD IS NOT NULL AND Health_Score IS NOT NULL) >= 2 AND isfinite(corr(CAST(ACV_USD AS DOUBLE), CAST(Health_Score AS DOUBLE))) THEN corr(CAST(ACV_USD AS DOUBLE), CAST(Health_Score AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'ACV_USD' AS feature_a, 'Feature_Adoption_Pct' AS feature_b, CASE WHEN count(*) FILTER (WHERE ACV_USD IS NOT NULL AND Feature_Adoption_Pct IS NOT NULL) >= 2 AND isfinite(corr(CAST(ACV_USD AS DOUBLE), CAST(Feature_Adoption_Pct AS DOUBLE))) THEN corr(CAST(ACV_USD AS DOUBLE), CAST(Feature_Adoption_Pct AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'ACV_USD' AS feature_a, 'Payment_Delay_Days' AS feature_b, CASE WHEN count(*) FILTER (WHERE ACV_USD IS NOT NULL AND Payment_Delay_Days IS NOT NULL) >= 2 AND isfinite(corr(CAST(ACV_USD AS DOUBLE), CAST(Payment_Delay_Days AS DOUBLE))) THEN corr(CAST(ACV_USD AS DOUBLE), CAST(Payment_Delay_Days AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'ACV_USD' AS feature_a, 'Support_Tickets' AS feature_b, CASE WHEN count(*) FILTER (WHERE ACV_USD IS NOT NULL AND Support_Tickets IS NOT NULL) >= 2 AND isfinite(corr(CAST(ACV_USD AS DOUBLE), CAST(Support_Tickets AS DOUBLE))) THEN corr(CAST(ACV_USD AS DOUBLE), CAST(Support_Tickets AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'ACV_USD' AS feature_a, 'ACV_USD' AS feature_b, CASE WHEN count(*) FILTER (WHERE ACV_USD IS NOT NULL AND ACV_USD IS NOT NULL) >= 2 AND isfinite(corr(CAST(ACV_USD AS DOUBLE), CAST(ACV_USD AS DOUBLE))) THEN corr(CAST(ACV_USD AS DOUBLE), CAST(ACV_USD AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'ACV_USD' AS feature_a, 'NPS_Score' AS feature_b, CASE WHEN count(*) FILTER (WHERE ACV_USD IS NOT NULL AND NPS_Score IS NOT NULL) >= 2 AND isfinite(corr(CAST(ACV_USD AS DOUBLE), CAST(NPS_Score AS DOUBLE))) THEN corr(CAST(ACV_USD AS DOUBLE), CAST(NPS_Score AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'ACV_USD' AS feature_a, 'Churn' AS feature_b, CASE WHEN count(*) FILTER (WHERE ACV_USD IS NOT NULL AND Churn IS NOT NULL) >= 2 AND isfinite(corr(CAST(ACV_USD AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(ACV_USD AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'NPS_Score' AS feature_a, 'Health_Score' AS feature_b, CASE WHEN count(*) FILTER (WHERE NPS_Score IS NOT NULL AND Health_Score IS NOT NULL) >= 2 AND isfinite(corr(CAST(NPS_Score AS DOUBLE), CAST(Health_Score AS DOUBLE))) THEN corr(CAST(NPS_Score AS DOUBLE), CAST(Health_Score AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'NPS_Score' AS feature_a, 'Feature_Adoption_Pct' AS feature_b, CASE WHEN count(*) FILTER (WHERE NPS_Score IS NOT NULL AND Feature_Adoption_Pct IS NOT NULL) >= 2 AND isfinite(corr(CAST(NPS_Score AS DOUBLE), CAST(Feature_Adoption_Pct AS DOUBLE))) THEN corr(CAST(NPS_Score AS DOUBLE), CAST(Feature_Adoption_Pct AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'NPS_Score' AS feature_a, 'Payment_Delay_Days' AS feature_b, CASE WHEN count(*) FILTER (WHERE NPS_Score IS NOT NULL AND Payment_Delay_Days IS NOT NULL) >= 2 AND isfinite(corr(CAST(NPS_Score AS DOUBLE), CAST(Payment_Delay_Days AS DOUBLE))) THEN corr(CAST(NPS_Score AS DOUBLE), CAST(Payment_Delay_Days AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'NPS_Score' AS feature_a, 'Support_Tickets' AS feature_b, CASE WHEN count(*) FILTER (WHERE NPS_Score IS NOT NULL AND Support_Tickets IS NOT NULL) >= 2 AND isfinite(corr(CAST(NPS_Score AS DOUBLE), CAST(Support_Tickets AS DOUBLE))) THEN corr(CAST(NPS_Score AS DOUBLE), CAST(Support_Tickets AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'NPS_Score' AS feature_a, 'ACV_USD' AS feature_b, CASE WHEN count(*) FILTER (WHERE NPS_Score IS NOT NULL AND ACV_USD IS NOT NULL) >= 2 AND isfinite(corr(CAST(NPS_Score AS DOUBLE), CAST(ACV_USD AS DOUBLE))) THEN corr(CAST(NPS_Score AS DOUBLE), CAST(ACV_USD AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'NPS_Score' AS feature_a, 'NPS_Score' AS feature_b, CASE WHEN count(*) FILTER (WHERE NPS_Score IS NOT NULL AND NPS_Score IS NOT NULL) >= 2 AND isfinite(corr(CAST(NPS_Score AS DOUBLE), CAST(NPS_Score AS DOUBLE))) THEN corr(CAST(NPS_Score AS DOUBLE), CAST(NPS_Score AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'NPS_Score' AS feature_a, 'Churn' AS feature_b, CASE WHEN count(*) FILTER (WHERE NPS_Score IS NOT NULL AND Churn IS NOT NULL) >= 2 AND isfinite(corr(CAST(NPS_Score AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(NPS_Score AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Churn' AS feature_a, 'Health_Score' AS feature_b, CASE WHEN count(*) FILTER (WHERE Churn IS NOT NULL AND Health_Score IS NOT NULL) >= 2 AND isfinite(corr(CAST(Churn AS DOUBLE), CAST(Health_Score AS DOUBLE))) THEN corr(CAST(Churn AS DOUBLE), CAST(Health_Score AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Churn' AS feature_a, 'Feature_Adoption_Pct' AS feature_b, CASE WHEN count(*) FILTER (WHERE Churn IS NOT NULL AND Feature_Adoption_Pct IS NOT NULL) >= 2 AND isfinite(corr(CAST(Churn AS DOUBLE), CAST(Feature_Adoption_Pct AS DOUBLE))) THEN corr(CAST(Churn AS DOUBLE), CAST(Feature_Adoption_Pct AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Churn' AS feature_a, 'Payment_Delay_Days' AS feature_b, CASE WHEN count(*) FILTER (WHERE Churn IS NOT NULL AND Payment_Delay_Days IS NOT NULL) >= 2 AND isfinite(corr(CAST(Churn AS DOUBLE), CAST(Payment_Delay_Days AS DOUBLE))) THEN corr(CAST(Churn AS DOUBLE), CAST(Payment_Delay_Days AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Churn' AS feature_a, 'Support_Tickets' AS feature_b, CASE WHEN count(*) FILTER (WHERE Churn IS NOT NULL AND Support_Tickets IS NOT NULL) >= 2 AND isfinite(corr(CAST(Churn AS DOUBLE), CAST(Support_Tickets AS DOUBLE))) THEN corr(CAST(Churn AS DOUBLE), CAST(Support_Tickets AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Churn' AS feature_a, 'ACV_USD' AS feature_b, CASE WHEN count(*) FILTER (WHERE Churn IS NOT NULL AND ACV_USD IS NOT NULL) >= 2 AND isfinite(corr(CAST(Churn AS DOUBLE), CAST(ACV_USD AS DOUBLE))) THEN corr(CAST(Churn AS DOUBLE), CAST(ACV_USD AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Churn' AS feature_a, 'NPS_Score' AS feature_b, CASE WHEN count(*) FILTER (WHERE Churn IS NOT NULL AND NPS_Score IS NOT NULL) >= 2 AND isfinite(corr(CAST(Churn AS DOUBLE), CAST(NPS_Score AS DOUBLE))) THEN corr(CAST(Churn AS DOUBLE), CAST(NPS_Score AS DOUBLE)) END AS correlation FROM c
UNION ALL
SELECT 'Churn' AS feature_a, 'Churn' AS feature_b, CASE WHEN count(*) FILTER (WHERE Churn IS NOT NULL AND Churn IS NOT NULL) >= 2 AND isfinite(corr(CAST(Churn AS DOUBLE), CAST(Churn AS DOUBLE))) THEN corr(CAST(Churn AS DOUBLE), CAST(Churn AS DOUBLE)) END AS correlation FROM c
)
