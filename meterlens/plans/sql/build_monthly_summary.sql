-- Charging days and total energy per calendar month and meter.
SELECT CAST(date_trunc('month', end_date_time) AS DATE) AS month,
       CAST(year(end_date_time) AS BIGINT) AS year_no,
       CAST(month(end_date_time) AS BIGINT) AS month_no,
       meter_name,
       CAST(COUNT(DISTINCT CAST(end_date_time AS DATE))
            FILTER (WHERE total_usage_kwh > 0 OR isnan(total_usage_kwh)) AS BIGINT) AS charging_events,
       SUM(total_usage_kwh) AS total_usage_kwh
FROM meter_readings
GROUP BY 1, 2, 3, 4
ORDER BY year_no NULLS LAST, month_no NULLS LAST, meter_name NULLS LAST
