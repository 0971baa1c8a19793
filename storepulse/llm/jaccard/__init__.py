"""Near-duplicate text clustering by exact Jaccard similarity of word shingle sets."""
