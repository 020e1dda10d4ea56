-- Per month and registered meter: energy against rated capacity, charging-day share.
WITH monthly AS (
    SELECT CAST(date_trunc('month', end_date_time) AS DATE) AS month,
           meter_name,
           CAST(COUNT(DISTINCT CAST(end_date_time AS DATE))
                FILTER (WHERE total_usage_kwh > 0 OR isnan(total_usage_kwh)) AS BIGINT) AS charging_events,
           SUM(total_usage_kwh) AS total_usage_kwh
    FROM meter_readings
    GROUP BY 1, 2
),
clean AS (
    SELECT month, meter_name, charging_events,
           CASE WHEN total_usage_kwh IS NULL OR isnan(total_usage_kwh) THEN 0.0
                ELSE total_usage_kwh END AS total_usage_kwh
    FROM monthly WHERE month IS NOT NULL AND meter_name IS NOT NULL
)
SELECT c.month, c.meter_name, r.site_name, r.rated_power_kw, c.charging_events, c.total_usage_kwh,
       CASE WHEN r.rated_power_kw > 0
            THEN c.total_usage_kwh / (r.rated_power_kw * day(last_day(c.month)) * 24) END AS utilisation,
       c.charging_events / day(last_day(c.month)) AS charging_day_share
FROM clean c JOIN charger_meters r ON r.meter_name = c.meter_name
