"""Preparing text corpora for training: cleaning, deduplication, labelling, archives and mixing."""
