SELECT CASE grouping(network, school_name) WHEN 0 THEN 'school' WHEN 1 THEN 'network' ELSE 'all' END
         AS scope,
       network,
       school_name,
       coalesce(sum(student_count), 0)::BIGINT AS students,
       coalesce(sum(c.seats), 0)::BIGINT AS seats,
       coalesce(sum(greatest(c.seats - student_count, 0)), 0)::BIGINT AS open_seats,
       coalesce(sum(greatest(student_count - c.seats, 0)), 0)::BIGINT AS excess_students,
       sum(student_count) / nullif(sum(c.seats), 0) AS fill_ratio
FROM ${capacity_cells} c
GROUP BY ROLLUP (network, school_name)
