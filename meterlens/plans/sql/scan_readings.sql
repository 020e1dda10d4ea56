-- Every stored reading, three columns.
SELECT end_date_time, meter_name, total_usage_kwh FROM meter_readings
