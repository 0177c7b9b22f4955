"""Tokenization: encoding text to token ids and decoding them back."""
