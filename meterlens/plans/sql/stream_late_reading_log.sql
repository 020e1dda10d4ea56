-- Every reading that landed more than 24 hours after it ended, with month and lag.
SELECT *, CAST(date_trunc('month', end_date_time) AS DATE) AS month,
       CAST((epoch_us(loaded_at) - epoch_us(end_date_time)) // 1000000 AS BIGINT) AS lag_seconds
FROM meter_readings
WHERE end_date_time IS NOT NULL AND epoch_us(loaded_at) - epoch_us(end_date_time) > 86400000000
