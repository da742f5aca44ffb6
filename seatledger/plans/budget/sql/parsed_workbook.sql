WITH grid AS (SELECT tab AS sheet, * FROM sheet_rows)
SELECT * FROM ${parsed_grid}
