"""Preparation of text corpora and embeddings for model training.

Each module holds one operator as functions from DataFrame to DataFrame:
filtering, near-duplicate removal, personal data, mixing, packing, sharding,
scoring and search. ``queries`` applies them to the tables of a data folder.
"""
