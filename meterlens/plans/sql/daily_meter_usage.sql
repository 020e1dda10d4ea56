-- Energy, reading count and charged flag per calendar day and meter.
SELECT CAST(end_date_time AS DATE) AS day,
       meter_name,
       COUNT(*) AS readings,
       SUM(total_usage_kwh) AS total_usage_kwh,
       COALESCE(bool_or(total_usage_kwh > 0 OR isnan(total_usage_kwh)), false) AS charged
FROM meter_readings
WHERE end_date_time IS NOT NULL
GROUP BY 1, 2
