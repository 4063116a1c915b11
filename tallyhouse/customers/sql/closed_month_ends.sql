-- The last days of the 24 closed months.
SELECT last_day(DATE '2024-06-01' + to_months(n::INT)) AS month_end FROM range(24) months(n)
