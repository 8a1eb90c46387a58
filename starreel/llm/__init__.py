"""Operators that turn web pages, documents and transcripts into language-model training data."""
