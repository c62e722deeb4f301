"""Operators for preparing text corpora: language, toxicity, licences, duplicates, token counts, packing, archives and vectors."""
