-- One row per distinct reading with its earliest load and number of copies.
WITH g AS (
    SELECT *,
           min(loaded_at) OVER (PARTITION BY end_date_time, meter_name, total_usage_kwh) AS first_load,
           count(*) OVER (PARTITION BY end_date_time, meter_name, total_usage_kwh) AS n
    FROM meter_readings
)
SELECT end_date_time, meter_name, total_usage_kwh, first_load AS loaded_at,
       min(batch_id) AS batch_id, CAST(max(n) AS BIGINT) AS copies
FROM g WHERE loaded_at = first_load
GROUP BY 1, 2, 3, 4
