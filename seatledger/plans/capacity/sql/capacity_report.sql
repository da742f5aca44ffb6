SELECT * EXCLUDE (was_tagged)
FROM ${capacity_of_all_years}
WHERE year = '26-27' AND was_tagged
