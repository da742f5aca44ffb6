WITH lags AS (SELECT *, recorded_at::DATE - entry_date AS lag FROM roster),
late AS (FROM lags WHERE lag > 0),
peaks AS (
  SELECT d.year, d.school_name, d.entry_date AS peak_date, count(*) AS missing
  FROM (SELECT DISTINCT year, school_name, entry_date FROM late) d
  JOIN late l ON l.year IS NOT DISTINCT FROM d.year
             AND l.school_name IS NOT DISTINCT FROM d.school_name
             AND l.entry_date <= d.entry_date AND d.entry_date < l.recorded_at::DATE
  GROUP BY d.year, d.school_name, d.entry_date
  QUALIFY row_number() OVER (PARTITION BY d.year, d.school_name ORDER BY missing DESC, peak_date) = 1
)
SELECT l.year, l.school_name, count(*) AS roster_rows, count(lag) AS dated_rows,
       count(*) FILTER (lag > 0) AS late_rows,
       count(*) FILTER (lag > 0) / nullif(count(lag), 0) AS late_share,
       quantile_disc(lag, 0.5) FILTER (lag > 0) AS median_days,
       quantile_disc(lag, 0.9) FILTER (lag > 0) AS p90_days,
       max(lag) FILTER (lag > 0) AS max_days,
       coalesce(max(missing), 0) AS peak_missing, max(peak_date) AS peak_date
FROM lags l
LEFT JOIN peaks p ON l.year IS NOT DISTINCT FROM p.year
                 AND l.school_name IS NOT DISTINCT FROM p.school_name
GROUP BY l.year, l.school_name
