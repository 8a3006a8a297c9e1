"""Column expressions: strict JSON parsing, localized names, numbers in text, dates, durations, ratios, labels."""
