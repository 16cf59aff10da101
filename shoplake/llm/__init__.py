"""Corpus preparation for language-model training.

Each module holds one operator over DataFrames: packing, n-gram scoring, URL
filtering, personal-data removal, near-duplicate detection for texts and for
embeddings, chat formatting, quality classification, web archives, benchmark
decontamination, byte-level BPE, vector codes and spelling variants.  ``queries`` applies them to the tables of a folder.
"""
