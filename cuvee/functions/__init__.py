"""Column expressions: text cleaning, parsing, classification, presentation and name similarity."""
