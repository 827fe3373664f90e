"""Operators that prepare text, chats and embeddings as training data."""
