SELECT * REPLACE (grade::VARCHAR AS grade) FROM forecast
UNION ALL BY NAME
SELECT *, 'total' AS grade FROM ${program_totals}
