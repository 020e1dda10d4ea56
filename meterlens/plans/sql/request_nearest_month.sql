-- Per request with a pointer date: every meter's point at the nearest series month.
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
),
cand AS (
    SELECT q.request_id, m.month,
           row_number() OVER (PARTITION BY q.request_id
                              ORDER BY abs(date_diff('day', q.probe_date, m.month)), m.month) AS rk
    FROM req q JOIN (SELECT DISTINCT month FROM series) m ON (q.s > q.e OR m.month BETWEEN q.s AND q.e)
    WHERE q.probe_date IS NOT NULL
)
SELECT c.request_id, s.month, s.meter_name, s.total_usage_kwh
FROM cand c JOIN series s ON s.month = c.month
WHERE c.rk = 1
