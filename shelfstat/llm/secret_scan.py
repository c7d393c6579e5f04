"""Find credentials and random strings in texts.

Three patterns find assigned passwords and keys, cloud access keys and long
hexadecimal strings. Beside them, a string without white space that a
tokenizer needs many tokens for is random: words are in its vocabulary,
random strings aren't. Digests of known lengths and identifiers are no
secrets and are left out of that test. Words joined to a random string, as in
a path or an assignment, would hide it, so parts of a string are tested too.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm.bpe import SPLIT_PATTERN, read_ranks
from shelfstat.llm.texts import map_rows, read_documents, with_text

ASSIGNED = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
#: Strings long enough for the token test.
LEAST_RANDOM = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_RANDOM},}}")
#: Parts of a path or an assignment, and of a name.
PART, NAME_PART = re.compile(r"[^/=]+"), re.compile(r"[^-_/=+]+")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
#: MD5, SHA-1 and SHA-2 digests have these numbers of hexadecimal digits.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
ONE_CASE_HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")
#: UUIDs, and numbers or words joined by - _ or / (a single word isn't left out: it may be random letters).
IDENTIFIER = re.compile(
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[-_/=+0-9]+"
    r"|[-_/=+]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)[-_/=+]+)+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)?"
)
KINDS = ("assign", "access", "hex", "random")


@lru_cache(maxsize=1)
def encoding(ranks_path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})


def is_known(string: str) -> bool:
    """Whether a string has the form of a digest or an identifier."""
    return bool(IDENTIFIER.fullmatch(string) or len(string) in DIGEST_LENGTHS and ONE_CASE_HEX.fullmatch(string))


def random_spans(string: str, tokens: tiktoken.Encoding, chars_per_token: float) -> list[tuple[int, int]]:
    """Where a string without white space is random.

    That is all of it, or what is left without the words and known forms at
    both ends (a key may have a / itself), or else single parts.
    """

    def is_random(start: int, end: int) -> bool:
        some = string[start:end]
        return end - start >= LEAST_RANDOM and not is_known(some) and end - start < chars_per_token * len(tokens.encode_ordinary(some))

    if is_random(0, len(string)):
        return [(0, len(string))]
    parts = [m.span() for m in PART.finditer(string)]
    other = [(a, b) for a, b in parts if not (is_known(string[a:b]) or b - a < LEAST_RANDOM and WORD.fullmatch(string, a, b))]
    if other and is_random(other[0][0], other[-1][1]):
        return [(other[0][0], other[-1][1])]
    found = []
    for a, b in other:
        if b - a >= LEAST_RANDOM:
            found += [(a, b)] if is_random(a, b) else [m.span() for m in NAME_PART.finditer(string, a, b) if is_random(*m.span())]
    return found


def find_secrets(text: str, tokens: tiktoken.Encoding, chars_per_token: float = 2.0) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, in code points, by start and then kind as in KINDS."""
    spans = [(m.start(), m.end(), 0) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [(m.start(), m.end(), 1) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), m.end(), 2) for m in HEXADECIMAL.finditer(text)]
    for m in CANDIDATE.finditer(text):
        spans += [(m.start() + start, m.start() + end, 3) for start, end in random_spans(m[0], tokens, chars_per_token)]
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(spans, key=lambda s: (s[0], s[2]))]


def scan_texts(docs: DataFrame, ranks_path: str, chars_per_token: float = 2.0) -> DataFrame:
    """The secrets of every whole text.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the spans that
    the patterns found), spans (all, as kind:start:end joined by commas) and
    n_random, one row for each row of `docs`. A null text counts as empty.
    Columns other than doc_id and text are ignored.
    """

    def make():
        tokens = encoding(ranks_path)

        def work(rows):
            out = {name: [] for name in ("n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")}
            for text in rows["text"]:
                found = find_secrets(text or "", tokens, chars_per_token)
                for kind in KINDS:
                    out[f"n_{kind}"].append(sum(k == kind for *_, k in found))
                base = ",".join(f"{kind}:{start}:{end}" for start, end, kind in found if kind != "random")
                out["base_sha256"].append(hashlib.sha256(base.encode()).hexdigest())
                out["spans"].append(",".join(f"{kind}:{start}:{end}" for start, end, kind in found))
            return out | {"doc_id": rows["doc_id"]}

        return work

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long"
    return map_rows(docs.select("doc_id", "text"), make, schema)


def redact(docs: DataFrame, ranks_path: str, mark: str = "[secret]", chars_per_token: float = 2.0) -> DataFrame:
    """`docs` with every secret replaced by `mark`; all rows and columns stay, and texts without a secret are unchanged."""

    def masked(text: str | None, tokens: tiktoken.Encoding) -> str | None:
        kept, at = [], 0
        for start, end, _ in find_secrets(text or "", tokens, chars_per_token):
            if start >= at:
                kept += [text[at:start], mark]
            at = max(at, end)
        return "".join(kept) + text[at:] if at else text

    @F.pandas_udf("string")
    def masked_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = encoding(ranks_path)
        for texts in batches:
            yield pd.Series([masked(text, tokens) for text in texts], dtype=object)

    return with_text(docs, masked_texts("text"))


def scan_documents(spark: SparkSession, source: str) -> DataFrame:
    """The secrets of the documents."""
    return scan_texts(read_documents(spark, source), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
