"""Column expressions for trimming, tokenising and parsing text."""
