-- Per load batch: the months its readings fall in.
SELECT batch_id, CAST(date_trunc('month', end_date_time) AS DATE) AS month,
       count(*) AS rows, max(loaded_at) AS loaded_at
FROM meter_readings GROUP BY 1, 2
