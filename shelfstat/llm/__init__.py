"""Operators that prepare a text corpus for language-model training.

Each module holds one operator. It takes a DataFrame with the columns
doc_id and text (other columns are ignored or carried along, as its
docstring says) and works on whole texts. The functions that take
(spark, source) apply the operator to the documents table of a folder.

    language        language of a text, by known words and character n-grams
    repeats         passages repeated across documents, by a collection suffix order
    windows         word windows repeated across documents, found by count-min sketches
    periodic        stretches of words said again and again
    packing         documents packed into fixed-length token sequences
    quality         quality rules kept as a ledger of failure bits
    line_dedup      lines already seen in earlier documents
    toxicity        weighted lexicon of insults
    fingerprints    order-sensitive min-hash fingerprints
    simhash         near copies within a few fingerprint bits
    bpe             byte-level BPE encoding by prefix tables
    secret_scan     credentials and random strings
    conversations   the prefix trie of conversations and what its nodes share
"""
