"""Preparation of training text: language, quality, duplicates, secrets, licences,
source mixing and sequence packing over a table of documents."""
