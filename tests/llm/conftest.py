"""Small made-up documents for the corpus operators."""

from __future__ import annotations

import os

import pytest

#: doc_id, text. The texts are made up for the tests, secrets included.
ROWS = [
    (1, "The quick brown fox jumps over the lazy dog and runs into the deep dark forest.\nA second line of text\nA SECOND line of text "),
    (2, "the QUICK brown fox jumps over the lazy dog and runs into the deep dark forest."),
    (3, "Der schnelle braune Fuchs springt über den faulen Hund.\nA second line of text\n\nshort"),
    (4, ""),
    (5, None),
    (6, " \t\n "),
    (None, "A second line of text\nno id here"),
    (None, None),
    (7, 'password = "hunter2hunter2" and 0123456789abcdef0123456789abcdef twice twice'),
    (7, 'password = "hunter2hunter2" and 0123456789abcdef0123456789abcdef twice twice'),
    (8, "naïve 中文 text\x1cwith odd signs 🎉 and a long tail " + "word another " * 3000),
    (9, "1234 5678 ..."),
    (-3, "x"),
]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) rows, with columns whose names the operators use themselves."""

    def make(rows):
        names = "lang string, source string, n_chars long, doc long, row string, chunk long, fingerprint string, place int, word string, kept_id long"
        every = [(doc_id, text, None if text is None else "en", "s", len(text or ""), 1, "r", 0, "f", None, "w", 5) for doc_id, text in rows]
        return spark.createDataFrame(every, f"doc_id long, text string, {names}")

    return make


@pytest.fixture(scope="session")
def docs(make_docs):
    return make_docs(ROWS)


@pytest.fixture(scope="session")
def nothing(make_docs):
    return make_docs([])


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
