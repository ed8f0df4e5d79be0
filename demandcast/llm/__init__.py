"""Operators that turn raw documents, web pages and conversations into model training data."""
