-- Distinct days with a positive reading per calendar month and meter.
SELECT CAST(date_trunc('month', end_date_time) AS DATE) AS month,
       meter_name,
       CAST(COUNT(DISTINCT CAST(end_date_time AS DATE))
            FILTER (WHERE total_usage_kwh > 0 OR isnan(total_usage_kwh)) AS BIGINT) AS charging_events
FROM meter_readings
GROUP BY 1, 2
