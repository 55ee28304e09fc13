"""Row-level column functions for text, token ids and vectors."""
