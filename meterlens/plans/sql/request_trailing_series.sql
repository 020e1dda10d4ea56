-- Per request: the series in its range inside its trailing 11-month window, flagged.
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
req AS (
    SELECT r.*,
           COALESCE(start_date, (SELECT min(month) FROM monthly)) AS s,
           COALESCE(end_date, CAST(requested_at AS DATE)) AS e
    FROM dashboard_requests r
),
series AS (
    SELECT make_date(CAST(year_no AS INTEGER), CAST(month_no AS INTEGER), 1) AS month,
           strftime(make_date(CAST(year_no AS INTEGER), CAST(month_no AS INTEGER), 1), '%b %Y') AS month_label,
           meter_name, total_usage_kwh
    FROM monthly WHERE month IS NOT NULL
)
SELECT q.request_id, m.month, m.month_label, m.meter_name, m.total_usage_kwh,
       CASE WHEN q.chosen_meters IS NULL OR len(q.chosen_meters) = 0 THEN true
            ELSE COALESCE(list_contains(q.chosen_meters, m.meter_name), false) END AS selected
FROM req q JOIN series m ON (q.s > q.e OR m.month BETWEEN q.s AND q.e)
WHERE CAST(m.month AS TIMESTAMP) BETWEEN q.requested_at - INTERVAL 11 MONTH AND q.requested_at
