"""Training-data operators: tokens, packing, quality, secrets, personal data, URLs, near copies and vector search."""
