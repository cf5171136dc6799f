"""A semantic model of matches, prices and categories that serves structured and natural-language queries."""
