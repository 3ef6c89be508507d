"""Operators that turn a collection of documents into training data for language models."""
