"""Statistical operators. Each processes all groups at once and returns a DataFrame."""
