-- Workbook rows with each cell read as text, as a date and as a number.
SELECT source_file, sheet, row_no, split_part(source_file, '/', 1) AS folder,
    list_transform(list_transform(cells, lambda raw: nullif(trim(raw, ' '), '')), lambda t: {
        txt: t,
        day: CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') THEN try_cast(t AS DATE) END,
        num: CASE WHEN length(regexp_replace(t, '\D', '', 'g')) BETWEEN 1 AND 18
            THEN try_cast(regexp_replace(t, '\D', '', 'g') AS BIGINT) * if(t LIKE '-%', -1, 1) END
    }) AS c
FROM sheet_rows
