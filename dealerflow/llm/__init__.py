"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame: quality rules, source mixing,
near-duplicate detection over texts and embeddings, chat formatting, quality,
toxicity and language classifiers, sequence packing and removal of personal
data.  ``queries`` applies them to a folder of Parquet tables.
"""
