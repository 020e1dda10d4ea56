-- Month rows with text keys, then the total row, for the range.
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
months AS (
    SELECT year_no, month_no, row_number() OVER (ORDER BY year_no, month_no) AS row_no
    FROM (SELECT DISTINCT year_no, month_no FROM clean)
),
meters AS (
    SELECT meter_name, row_number() OVER (ORDER BY meter_name) AS meter_pos
    FROM (SELECT DISTINCT meter_name FROM clean)
),
cells AS (
    SELECT m.year_no, m.month_no, m.row_no, t.meter_name, t.meter_pos,
           c.charging_events, c.total_usage_kwh
    FROM months m CROSS JOIN meters t
    LEFT JOIN clean c
      ON c.year_no = m.year_no AND c.month_no = m.month_no AND c.meter_name = t.meter_name
)
SELECT CAST(year_no AS VARCHAR) AS year_no, CAST(month_no AS VARCHAR) AS month_no, row_no,
       meter_name, meter_pos, COALESCE(charging_events, 0) AS charging_events,
       COALESCE(total_usage_kwh, 0.0) AS total_usage_kwh
FROM cells
UNION ALL
SELECT 'Total', '', (SELECT count(*) FROM months) + 1, meter_name, meter_pos,
       CAST(SUM(COALESCE(charging_events, 0)) AS BIGINT), SUM(COALESCE(total_usage_kwh, 0.0))
FROM cells GROUP BY meter_name, meter_pos
