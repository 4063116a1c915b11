-- One row per stock transaction, from its latest pull.
SELECT *, timezone('Etc/GMT-7', issued_at)::DATE AS issued_date FROM stock_moves
QUALIFY row_number() OVER (PARTITION BY move_hash ORDER BY loaded_at DESC) = 1
