WITH spans AS ${roster_spans}
SELECT student_number, year, a.school_name AS school_a, b.school_name AS school_b,
       min(greatest(a.entry_date, b.entry_date)) AS first_day,
       nullif(max(least(a.until, b.until)), DATE 'infinity') - 1 AS last_day
FROM spans a
JOIN spans b USING (student_number, year)
WHERE a.school_name < b.school_name AND a.entry_date < b.until AND b.entry_date < a.until
GROUP BY ALL
