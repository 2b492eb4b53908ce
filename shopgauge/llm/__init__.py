"""Training-data jobs over tables of documents and embeddings: token counts and token
files, quality and toxicity scores, secret scans, near-duplicate joins, exact and
approximate vector search, and mixing documents to target weights."""
