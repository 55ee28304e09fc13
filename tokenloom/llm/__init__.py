"""Corpus preparation for language models: cleaning, deduplication, labelling and tokenization.

Nothing else in tokenloom depends on this package.
"""
