"""Training-data operators: language, duplicates, personal data, mixing, tokens, vector search."""
