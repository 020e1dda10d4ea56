-- Meters present in the range 2021-03-15 .. 2023-06-10.
WITH monthly AS (
    SELECT CAST(date_trunc('month', end_date_time) AS DATE) AS month,
           CAST(year(end_date_time) AS BIGINT) AS year_no,
           CAST(month(end_date_time) AS BIGINT) AS month_no,
           meter_name,
           CAST(COUNT(DISTINCT CAST(end_date_time AS DATE))
                FILTER (WHERE total_usage_kwh > 0 OR isnan(total_usage_kwh)) AS BIGINT) AS charging_events,
           SUM(total_usage_kwh) AS total_usage_kwh
    FROM meter_readings
    GROUP BY 1, 2, 3, 4
),
in_range AS (
    SELECT * FROM monthly WHERE month BETWEEN DATE '2021-03-15' AND DATE '2023-06-10'
)
SELECT DISTINCT meter_name FROM in_range
WHERE month IS NOT NULL AND meter_name IS NOT NULL
ORDER BY meter_name
