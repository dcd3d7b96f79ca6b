"""Column expressions for money, dates, names, delimited text and page markup."""
