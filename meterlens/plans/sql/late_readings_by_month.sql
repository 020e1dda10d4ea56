-- Per month and meter: readings that landed more than 24 hours after they ended.
SELECT CAST(date_trunc('month', end_date_time) AS DATE) AS month, meter_name,
       count(*) AS late_rows, sum(total_usage_kwh) AS late_usage_kwh,
       CAST(max((epoch_us(loaded_at) - epoch_us(end_date_time)) // 86400000000) AS BIGINT) AS max_lag_days
FROM meter_readings
WHERE end_date_time IS NOT NULL AND epoch_us(loaded_at) - epoch_us(end_date_time) > 86400000000
GROUP BY 1, 2
