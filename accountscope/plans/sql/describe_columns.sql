WITH a AS (SELECT *, row_number() OVER () AS _ord FROM accounts),
c AS (SELECT * EXCLUDE (_ord, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY _ord) AS _rn FROM a) WHERE _rn = 1)
SELECT * FROM (
SELECT 'ACV_USD' AS column_name, count(ACV_USD) AS count, avg(ACV_USD) AS mean, stddev_samp(ACV_USD) AS std, CAST(min(ACV_USD) AS DOUBLE) AS min, quantile_cont(ACV_USD, 0.25) AS q25, quantile_cont(ACV_USD, 0.5) AS q50, quantile_cont(ACV_USD, 0.75) AS q75, CAST(max(ACV_USD) AS DOUBLE) AS max FROM c
UNION ALL
SELECT 'Lifetime_Revenue_USD' AS column_name, count(Lifetime_Revenue_USD) AS count, avg(Lifetime_Revenue_USD) AS mean, stddev_samp(Lifetime_Revenue_USD) AS std, CAST(min(Lifetime_Revenue_USD) AS DOUBLE) AS min, quantile_cont(Lifetime_Revenue_USD, 0.25) AS q25, quantile_cont(Lifetime_Revenue_USD, 0.5) AS q50, quantile_cont(Lifetime_Revenue_USD, 0.75) AS q75, CAST(max(Lifetime_Revenue_USD) AS DOUBLE) AS max FROM c
UNION ALL
SELECT 'Health_Score' AS column_name, count(Health_Score) AS count, avg(Health_Score) AS mean, stddev_samp(Health_Score) AS std, CAST(min(Health_Score) AS DOUBLE) AS min, quantile_cont(Health_Score, 0.25) AS q25, quantile_cont(Health_Score, 0.5) AS q50, quantile_cont(Health_Score, 0.75) AS q75, CAST(max(Health_Score) AS DOUBLE) AS max FROM c
UNION ALL
SELECT 'Tenure_Months' AS column_name, count(Tenure_Months) AS count, avg(Tenure_Months) AS mean, stddev_samp(Tenure_Months) AS std, CAST(min(Tenure_Months) AS DOUBLE) AS min, quantile_cont(Tenure_Months, 0.25) AS q25, quantile_cont(Tenure_Months, 0.5) AS q50, quantile_cont(Tenure_Months, 0.75) AS q75, CAST(max(Tenure_Months) AS DOUBLE) AS max FROM c
UNION ALL
SELECT 'Feature_Adoption_Pct' AS column_name, count(Feature_Adoption_Pct) AS count, avg(Feature_Adoption_Pct) AS mean, stddev_samp(Feature_Adoption_Pct) AS std, CAST(min(Feature_Adoption_Pct) AS DOUBLE) AS min, quantile_cont(Feature_Adoption_Pct, 0.25) AS q25, quantile_cont(Feature_Adoption_Pct, 0.5) AS q50, quantile_cont(Feature_Adoption_Pct, 0.75) AS q75, CAST(max(Feature_Adoption_Pct) AS DOUBLE) AS max FROM c
UNION ALL
SELECT 'Payment_Delay_Days' AS column_name, count(Payment_Delay_Days) AS count, avg(Payment_Delay_Days) AS mean, stddev_samp(Payment_Delay_Days) AS std, CAST(min(Payment_Delay_Days) AS DOUBLE) AS min, quantile_cont(Payment_Delay_Days, 0.25) AS q25, quantile_cont(Payment_Delay_Days, 0.5) AS q50, quantile_cont(Payment_Delay_Days, 0.75) AS q75, CAST(max(Payment_Delay_Days) AS DOUBLE) AS max FROM c
UNION ALL
SELECT 'NPS_Score' AS column_name, count(NPS_Score) AS count, avg(NPS_Score) AS mean, stddev_samp(NPS_Score) AS std, CAST(min(NPS_Score) AS DOUBLE) AS min, quantile_cont(NPS_Score, 0.25) AS q25, quantile_cont(NPS_Score, 0.5) AS q50, quantile_cont(NPS_Score, 0.75) AS q75, CAST(max(NPS_Score) AS DOUBLE) AS max FROM c
)
