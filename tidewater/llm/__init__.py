"""Operations that prepare text corpora for training language models.

Every module takes and returns DataFrames: line cleaning, exact passage
deduplication, token counts, language-model scores, secret scanning,
document fingerprints, web archives, source mixing, near-duplicate joins and
sequence packing. ``jobs`` applies them to the ``documents`` and ``pages``
tables.
"""
