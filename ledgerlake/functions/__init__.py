"""Column expressions: text cleaning, field parsers, calendar attributes and money arithmetic."""
