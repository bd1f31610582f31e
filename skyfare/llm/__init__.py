"""Preparation of language-model training text: filtering, extraction, dedup, mixing, tokenising."""
