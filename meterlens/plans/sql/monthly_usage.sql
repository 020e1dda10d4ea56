-- All energy per calendar month and meter.
SELECT CAST(date_trunc('month', end_date_time) AS DATE) AS month,
       meter_name,
       SUM(total_usage_kwh) AS total_usage_kwh
FROM meter_readings
GROUP BY 1, 2
