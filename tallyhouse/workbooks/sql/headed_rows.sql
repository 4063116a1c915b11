-- The rows below a header, with their cells by header name.
SELECT source_file, sheet, row_no, folder, headers, c[1].txt AS first_cell,
    map_from_entries(list_transform(list_distinct(headers), lambda h: (h, c[list_position(headers, h)]))) AS f
FROM typed_sheet_rows JOIN sheet_headers USING (source_file, sheet)
WHERE row_no > header_row
