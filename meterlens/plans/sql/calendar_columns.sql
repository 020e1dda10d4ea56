-- Calendar attributes of every distinct reading date.
SELECT day,
       CAST(day AS TIMESTAMP) AS day_start,
       CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(year(day) AS BIGINT) AS year_no,
       CAST(month(day) AS BIGINT) AS month_no,
       CAST(day(day) AS BIGINT) AS day_of_month,
       strftime(day, '%Y') AS year,
       strftime(day, '%A') AS day_name,
       make_date(year(day), month(day), 1) AS rebuilt_month
FROM (SELECT DISTINCT CAST(end_date_time AS DATE) AS day
      FROM meter_readings WHERE end_date_time IS NOT NULL)
