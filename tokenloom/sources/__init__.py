"""Readers and writers for corpora, training sets, models and results."""
