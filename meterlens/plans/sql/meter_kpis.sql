-- The usage cards as rows: one labelled value per meter and measure.
WITH monthly AS (
    SELECT CAST(date_trunc('month', end_date_time) AS DATE) AS month,
           CAST(year(end_date_time) AS BIGINT) AS year_no,
           CAST(month(end_date_time) AS BIGINT) AS month_no,
           meter_name,
           CAST(COUNT(DISTINCT CAST(end_date_time AS DATE))
                FILTER (WHERE total_usage_kwh > 0 OR isnan(total_usage_kwh)) AS BIGINT) AS charging_events,
           SUM(total_usage_kwh) AS total_usage_kwh
    FROM meter_readings
    GROUP BY 1, 2, 3, 4
),
in_range AS (
    SELECT * FROM monthly WHERE month BETWEEN DATE '2021-03-15' AND DATE '2023-06-10'
),
clean AS (
    SELECT month, year_no, month_no, meter_name, charging_events,
           CASE WHEN total_usage_kwh IS NULL OR isnan(total_usage_kwh) THEN 0.0
                ELSE total_usage_kwh END AS total_usage_kwh
    FROM in_range
    WHERE month IS NOT NULL AND meter_name IS NOT NULL
),
totals AS (
    SELECT meter_name,
           CAST(SUM(charging_events) AS BIGINT) AS charging_events,
           round_even(CAST(SUM(CAST(total_usage_kwh AS DECIMAL(38, 6))) AS DOUBLE) * 100, 0) / 100 + 0.0 AS total_usage_kwh
    FROM clean GROUP BY meter_name
)
SELECT meter_name, 'Charging Events' AS metric, CAST(charging_events AS DOUBLE) AS value,
       CAST(charging_events AS VARCHAR) AS display_value
FROM totals
UNION ALL
SELECT meter_name, 'Total Usage (kWh)', total_usage_kwh, printf('%.2f', total_usage_kwh)
FROM totals
