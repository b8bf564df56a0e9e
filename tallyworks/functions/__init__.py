"""Column expressions: text, numbers, dates, bands, JSON values, labels and distributions."""
