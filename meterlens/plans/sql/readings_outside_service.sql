-- Per registered meter: readings dated before commissioning or after retirement.
SELECT m.meter_name,
       CAST(sum(CASE WHEN CAST(m.end_date_time AS DATE) < r.commissioned_on THEN 1 ELSE 0 END) AS BIGINT)
           AS before_commissioning,
       CAST(sum(CASE WHEN r.retired_on IS NOT NULL AND CAST(m.end_date_time AS DATE) > r.retired_on
                     THEN 1 ELSE 0 END) AS BIGINT) AS after_retirement,
       CAST(count(*) AS BIGINT) AS readings
FROM meter_readings m JOIN charger_meters r ON r.meter_name = m.meter_name
WHERE m.end_date_time IS NOT NULL
GROUP BY 1
