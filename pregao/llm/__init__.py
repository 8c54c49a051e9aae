"""Preparation of language-model training data from a corpus of documents.

Each module holds one operator that takes and returns DataFrames:

* ``quality``    -- text statistics and character n-gram perplexity bands.
* ``licenses``   -- license phrases and an exact set-similarity join with notices.
* ``pieces``     -- SentencePiece encoding through a prefix table, and decoding.
* ``simhash``    -- near-duplicate groups from fingerprints and BK-trees.
* ``toxicity``   -- a character n-gram classifier trained on labelled text.
* ``vectors``    -- near-duplicate embeddings by cross-polytope hashing.
* ``personal``   -- personal data, plain or disguised, with source offsets.
* ``secrets``    -- credentials found by one combined automaton.
* ``packing``    -- sequences of related documents packed to a fixed window.
* ``extraction`` -- main text of web pages by template deduction.
* ``codes``      -- short codes for embeddings from a codebook for each part.
* ``copies``     -- equal texts, merged within tasks before they meet.
* ``resampling`` -- documents drawn to match a target corpus.

``jobs`` applies them to the tables of a data folder; ``batches``, ``shared``
and ``components`` are helpers.
"""
