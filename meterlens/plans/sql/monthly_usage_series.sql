-- The monthly energy series per meter in the range 2021-03-15 .. 2023-06-10.
WITH monthly AS (
    SELECT CAST(date_trunc('month', end_date_time) AS DATE) AS month,
           CAST(year(end_date_time) AS BIGINT) AS year_no,
           CAST(month(end_date_time) AS BIGINT) AS month_no,
           meter_name,
           SUM(total_usage_kwh) AS total_usage_kwh
    FROM meter_readings
    GROUP BY 1, 2, 3, 4
),
series AS (
    SELECT make_date(CAST(year_no AS INTEGER), CAST(month_no AS INTEGER), 1) AS month,
           strftime(make_date(CAST(year_no AS INTEGER), CAST(month_no AS INTEGER), 1), '%b %Y') AS month_label,
           meter_name, total_usage_kwh
    FROM monthly
    WHERE month BETWEEN DATE '2021-03-15' AND DATE '2023-06-10'
)
SELECT * FROM series
