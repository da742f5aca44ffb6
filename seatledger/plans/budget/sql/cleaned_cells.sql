SELECT tab, row_idx, cells[1] AS c0, cells[2] AS c1, cells[3] AS c2, cells[4] AS c3, cells[5] AS c4
FROM ${parsed_workbook}
