"""Operations on text corpora and embeddings for preparing model training data."""
