"""Star schema: facts and dimensions with stable hashed surrogate keys and an Unknown member for unmatched rows."""
