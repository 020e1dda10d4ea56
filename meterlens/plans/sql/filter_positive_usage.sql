-- Readings with usage above zero; NaN counts as above zero.
SELECT end_date_time, meter_name, total_usage_kwh
FROM meter_readings
WHERE total_usage_kwh > 0 OR isnan(total_usage_kwh)
