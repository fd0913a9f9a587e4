"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or
vectors: quality and toxicity scores, language identification, main-text
extraction, removal of repeated lines, passages and documents, benchmark
decontamination and packing into training sequences.
"""
