-- Accepted export lines, once per (file, line), typed.
WITH lines AS (
    SELECT DISTINCT ON (export_file, line_no) * FROM reading_exports
),
t AS (
    SELECT export_file, line_no,
           regexp_replace(end_date_time, '^\s+|\s+$', '', 'g') AS ts_text,
           regexp_replace(meter_name, '^\s+|\s+$', '', 'g') AS meter,
           regexp_replace(total_usage_kwh, '^\s+|\s+$', '', 'g') AS kwh_text
    FROM lines
),
body AS (
    SELECT * FROM t
    WHERE NOT COALESCE(ts_text = 'end_date_time' AND meter = 'meter_name' AND kwh_text = 'total_usage_kwh', false)
),
typed AS (
    SELECT export_file, line_no,
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS end_date_time,
           meter AS meter_name,
           CASE WHEN regexp_full_match(kwh_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(kwh_text AS DOUBLE) END AS total_usage_kwh
    FROM body
)
SELECT * FROM typed
WHERE end_date_time IS NOT NULL AND length(meter_name) > 0
  AND total_usage_kwh IS NOT NULL AND NOT isnan(total_usage_kwh) AND NOT isinf(total_usage_kwh)
