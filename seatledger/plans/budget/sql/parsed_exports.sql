WITH grid AS (SELECT file_id AS sheet, * FROM ${export_grids})
SELECT * FROM ${parsed_grid}
