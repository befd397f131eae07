"""Preparation of language-model training data: sharding, chat rendering, packing, filtering,
near-duplicate search, archives, vector search, secret scans and tokenization."""
