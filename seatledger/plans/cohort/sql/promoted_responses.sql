SELECT i.* REPLACE (g.next_grade AS grade)
FROM intent i
JOIN (SELECT DISTINCT * FROM ${next_grades}) g USING (response_id)
WHERE g.next_grade <= 12
