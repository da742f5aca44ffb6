SELECT tab, row_idx, c0 AS grade_cell, c1 AS seats_cell
FROM ${parsed_workbook}
WHERE row_idx > header_idx
