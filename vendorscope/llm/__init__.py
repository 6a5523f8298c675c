"""Preparation of language-model training data: cleaning, de-duplication, mixing, packing and storage."""
