SELECT * FROM ${registrations_tagged_new}
UNION ALL BY NAME
SELECT *, 'returning' AS new_or_returning FROM intent
