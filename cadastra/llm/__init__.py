"""Operators that prepare text corpora for training language models: cleaning, deduplication, mixing, packing."""
