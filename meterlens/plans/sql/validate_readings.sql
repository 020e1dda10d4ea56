-- Every stored reading with the first problem that applies to it.
SELECT *,
       CASE WHEN end_date_time IS NULL THEN 'missing_time'
            WHEN meter_name IS NULL OR regexp_replace(meter_name, '^\s+|\s+$', '', 'g') = '' THEN 'missing_meter'
            WHEN total_usage_kwh IS NULL THEN 'missing_usage'
            WHEN isnan(total_usage_kwh) THEN 'nan_usage'
            WHEN end_date_time > loaded_at THEN 'time_after_load'
            WHEN end_date_time = TIMESTAMP '1970-01-01 00:00:00' THEN 'sentinel_time'
       END AS issue
FROM meter_readings
