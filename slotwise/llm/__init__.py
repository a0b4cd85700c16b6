"""Preparation of language-model training data: filters, deduplication, tokens and chat formats.

Each module holds one operator with its own interface; ``jobs`` applies them to the tables of a folder.
"""
