"""Preparing text corpora for language-model training.

Each module holds one operator over tables of documents or vectors; ``jobs`` holds
the ready-to-run jobs over a folder of tables.
"""
