"""Operations on text corpora: fingerprints, deduplication, packing, tagging, scoring and search."""
