"""Column expressions used by the operators: tokens, keys, weights, scores, text layout."""
