-- The totals table in long form: cells, month, meter and grand totals, for the range.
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
)
SELECT 'cell' AS row_kind, year_no, month_no, meter_name,
       CAST(charging_events AS BIGINT) AS charging_events, total_usage_kwh
FROM clean
UNION ALL
SELECT 'month_total', year_no, month_no, NULL, CAST(SUM(charging_events) AS BIGINT), SUM(total_usage_kwh)
FROM clean GROUP BY year_no, month_no
UNION ALL
SELECT 'meter_total', NULL, NULL, meter_name, CAST(SUM(charging_events) AS BIGINT), SUM(total_usage_kwh)
FROM clean GROUP BY meter_name
UNION ALL
SELECT 'grand_total', NULL, NULL, NULL, CAST(SUM(charging_events) AS BIGINT), SUM(total_usage_kwh)
FROM clean HAVING count(*) > 0
