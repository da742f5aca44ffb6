SELECT tab, header_idx FROM ${parsed_workbook} WHERE row_idx = header_idx
