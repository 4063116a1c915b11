-- Every row of the team sheets with the headers whose cells fail.
SELECT source_file, sheet, row_no, lower(f['Staff'].txt) AS subject, upper(f['Team'].txt) AS team,
    f['From'].day AS valid_from, f['To'].day AS valid_to,
    list_where(['From', 'Staff', 'Team', 'To'], [
        valid_from IS NULL,
        NOT coalesce(regexp_full_match(subject, '[^@\s]+@[^@\s]+\.[^@\s]+'), false),
        team IS NULL,
        f['To'].txt IS NOT NULL AND (valid_to IS NULL OR coalesce(valid_to < valid_from, false))
    ]) AS problems
FROM headed_rows
WHERE folder = 'team_members'
