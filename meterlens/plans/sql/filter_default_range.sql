-- The default range up to 2023-05-20 12:30: earliest month to that date.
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
)
SELECT * FROM monthly
WHERE CASE WHEN (SELECT min(month) FROM monthly) <= DATE '2023-05-20'
           THEN month BETWEEN (SELECT min(month) FROM monthly) AND DATE '2023-05-20'
           ELSE true END
ORDER BY year_no, month_no, meter_name NULLS LAST
