-- Per request and meter: charging days and energy (rounded half-even at cents)
-- over the request's resolved month range.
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
)
SELECT q.request_id, m.meter_name,
       CAST(SUM(m.charging_events) AS BIGINT) AS charging_events,
       round_even(CAST(SUM(CAST(CASE WHEN m.total_usage_kwh IS NULL OR isnan(m.total_usage_kwh) THEN 0.0
                                     ELSE m.total_usage_kwh END AS DECIMAL(38, 6))) AS DOUBLE) * 100, 0) / 100
           AS total_usage_kwh
FROM req q JOIN monthly m ON (q.s > q.e OR m.month BETWEEN q.s AND q.e)
WHERE m.month IS NOT NULL AND m.meter_name IS NOT NULL
GROUP BY 1, 2
