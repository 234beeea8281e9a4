"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames: near-duplicate search for
vectors and texts, toxicity and quality classifiers, URL rules, token counts,
exact vector search, corpus scoring, source mixing and sequence packing.
``jobs`` applies them to the tables of an input folder.
"""
