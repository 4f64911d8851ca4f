"""Operators that turn raw text into training data: filter, deduplicate, decontaminate, score, tokenize."""
