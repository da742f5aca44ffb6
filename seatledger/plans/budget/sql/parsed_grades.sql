SELECT tab, row_idx, c0, grade FROM ${parsed_workbook}
