"""Operators that prepare text for language-model training: masking, deduplication, scoring, packing."""
