"""Operations on text corpora, conversations and embeddings: tokenising, near-copy search, filtering and packing."""
