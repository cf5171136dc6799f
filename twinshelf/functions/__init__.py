"""Column expressions for text, prices, vectors and exactly rounded ratios."""
