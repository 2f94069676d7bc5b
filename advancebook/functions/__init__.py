"""Column expressions for text, dates, money and the lender's business rules."""
