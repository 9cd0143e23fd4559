"""Operators for preparing language-model training data: text quality, duplicates, mixing, tokens, models, vectors, archives."""
