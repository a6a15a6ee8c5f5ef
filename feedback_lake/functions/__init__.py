"""Column expressions: text cleaning, exact arithmetic, prices, JSON values, labels and terms."""
