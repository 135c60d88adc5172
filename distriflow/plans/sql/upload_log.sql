-- Uploads of July 2026 received from 2026-07-14 09:30 to 2026-07-15 09:30 inclusive, shown four hours later.
SELECT DISTINCT upper(trim(distributor_code)) AS distributor_code, source_file, load_ts,
       load_ts + INTERVAL 4 HOUR AS shown_ts
FROM sellout_daily
WHERE year = 2026 AND try_cast(trim(period) AS INTEGER) = 7
  AND load_ts BETWEEN TIMESTAMPTZ '2026-07-14 09:30:00+00' AND TIMESTAMPTZ '2026-07-15 09:30:00+00'
