-- Per month: the number of distinct meters with a positive reading.
SELECT CAST(date_trunc('month', end_date_time) AS DATE) AS month,
       CAST(count(DISTINCT meter_name) AS DOUBLE) AS active_meters
FROM meter_readings
WHERE end_date_time IS NOT NULL AND meter_name IS NOT NULL
  AND (total_usage_kwh > 0 OR isnan(total_usage_kwh))
GROUP BY 1
