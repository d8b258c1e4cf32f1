"""Column -> Column building blocks: text, dates, phonetics and JSON."""
