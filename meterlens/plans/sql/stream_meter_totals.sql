-- Per meter: charging days and energy (NULL and NaN as 0) over its whole history.
SELECT meter_name,
       CAST(COUNT(DISTINCT CAST(end_date_time AS DATE))
            FILTER (WHERE total_usage_kwh > 0 OR isnan(total_usage_kwh)) AS BIGINT) AS charging_events,
       SUM(CASE WHEN total_usage_kwh IS NULL OR isnan(total_usage_kwh) THEN 0.0 ELSE total_usage_kwh END)
           AS total_usage_kwh
FROM meter_readings
WHERE end_date_time IS NOT NULL AND meter_name IS NOT NULL
GROUP BY 1
