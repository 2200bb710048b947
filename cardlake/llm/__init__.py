"""Preparation of text corpora and embeddings for model training.

One module per operator; ``queries`` applies each operator to the tables of a
folder. Shared parts are ``words`` (word and shingle hashes), ``encoding``
(tokenizer ids), ``blocks`` (top-k over blocks of vectors) and ``store``
(intermediate tables).
"""
