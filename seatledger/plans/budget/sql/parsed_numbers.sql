SELECT tab, row_idx, c1, numbers[2] AS number FROM ${parsed_workbook}
