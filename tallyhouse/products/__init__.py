"""Product sales, returns, stock, prices and merchandising."""
