-- Per stored meter name: counts of missing, NaN, negative, zero, repeated and late rows.
WITH per AS (
    SELECT meter_name, end_date_time, total_usage_kwh, count(*) AS n,
           sum(CASE WHEN end_date_time IS NOT NULL
                     AND epoch_us(loaded_at) - epoch_us(end_date_time) > 86400000000 THEN 1 ELSE 0 END) AS late
    FROM meter_readings GROUP BY 1, 2, 3
)
SELECT meter_name,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN end_date_time IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_time,
       CAST(sum(CASE WHEN total_usage_kwh IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_usage,
       CAST(sum(CASE WHEN isnan(total_usage_kwh) THEN n ELSE 0 END) AS BIGINT) AS nan_usage,
       CAST(sum(CASE WHEN total_usage_kwh < 0 THEN n ELSE 0 END) AS BIGINT) AS negative_usage,
       CAST(sum(CASE WHEN total_usage_kwh = 0 THEN n ELSE 0 END) AS BIGINT) AS zero_usage,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(sum(late) AS BIGINT) AS late_rows
FROM per GROUP BY 1
