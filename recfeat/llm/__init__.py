"""Text corpus preprocessing for language-model training: filtering, deduplication, search, tokenisation and packing."""
