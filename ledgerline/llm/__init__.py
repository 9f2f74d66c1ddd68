"""Preparation of text for training language models: formatting, archives,
filters, duplicate search, extraction, encoding and packing.

Every module holds one operator (DataFrame in, DataFrame out) and, at its end,
the job that applies it to a whole table of a data folder."""
