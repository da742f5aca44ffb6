-- The roster rows that cover at least one day. `until` is the exit date, or infinity.
SELECT *, coalesce(exit_date, DATE 'infinity') AS until
FROM roster
WHERE student_number IS NOT NULL AND school_name IS NOT NULL AND year IS NOT NULL
  AND entry_date < coalesce(exit_date, DATE 'infinity')
