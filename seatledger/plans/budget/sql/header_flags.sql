SELECT tab, row_idx, is_header FROM ${parsed_workbook}
