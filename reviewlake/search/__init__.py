"""Keyword and semantic search over tasting notes."""
