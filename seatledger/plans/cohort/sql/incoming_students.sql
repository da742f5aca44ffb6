SELECT * FROM ${new_students}
UNION ALL BY NAME
SELECT * FROM ${returning_students}
