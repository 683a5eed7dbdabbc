"""Tokenization: encoding, token counting, chat templates and token files."""
