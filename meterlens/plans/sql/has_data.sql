-- Whether each summary has rows in the range 2021-03-15 .. 2023-06-10.
WITH monthly AS (
    SELECT DISTINCT CAST(date_trunc('month', end_date_time) AS DATE) AS month FROM meter_readings
),
weekday AS (
    SELECT DISTINCT year(end_date_time) AS year FROM meter_readings
    WHERE total_usage_kwh > 0 OR isnan(total_usage_kwh)
)
SELECT 'monthly' AS summary,
       EXISTS (SELECT 1 FROM monthly WHERE month BETWEEN DATE '2021-03-15' AND DATE '2023-06-10') AS has_data
UNION ALL
SELECT 'weekday', EXISTS (SELECT 1 FROM weekday WHERE year BETWEEN 2021 AND 2023)
