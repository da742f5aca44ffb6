SELECT tab, row_idx, kind, grade, budgeted_enrollment FROM ${parsed_workbook} WHERE kind IS NOT NULL
