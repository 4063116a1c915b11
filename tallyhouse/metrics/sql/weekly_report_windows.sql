-- The windows of the weekly report as of the default reporting date.
SELECT window_name, first_day::DATE AS window_start, last_day::DATE AS window_end
FROM (VALUES
    ('wtd', '2026-06-15', '2026-06-17'), ('prev_wtd_same_span', '2026-06-08', '2026-06-10'),
    ('prev_week_full', '2026-06-08', '2026-06-14'), ('mtd', '2026-06-01', '2026-06-17'),
    ('prev_month_full', '2026-05-01', '2026-05-31')
) bounds(window_name, first_day, last_day)
