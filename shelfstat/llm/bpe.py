"""Byte-level BPE by prefix tables.

For every prefix of a piece of text there is exactly one token that can be
the last one of the prefix's encoding. The table of these last tokens gives
the encoding of every prefix: take the last token, step back by its length,
repeat. The table of a longer text starts with the table of its prefix, so
an append computes only the new entries, and after an edit the entries are
the old ones again as soon as as many of them agree as the longest token has
bytes.

A token may follow another if encoding the bytes of both gives these two
tokens; a sequence in which every token may follow its neighbour is the
encoding of its bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache
from itertools import chain

import regex
from pyspark.sql import DataFrame, SparkSession

from shelfstat.llm.texts import map_rows, read_documents

#: How texts are split before encoding: contractions, letters, digits and other signs with one leading space, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: After every merge.
NEVER = 1 << 40
#: Entries that each of a task's caches may hold before it starts anew.
CACHE_SIZE = 400_000
#: How many first bytes of pieces have their table kept.
HEADS = (3, 5, 7, 9)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a .tiktoken file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Byte-level BPE ranks, encoded by last-token tables."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        #: For everything that a token can end with: the tokens that this ends with, with their lengths, the longest first.
        self.endings: dict[bytes, tuple[tuple[int, int], ...]] = {b"": ()}
        for ending in sorted({token[at:] for token in ranks for at in range(len(token))}, key=len):
            shorter = self.endings[ending[1:]]
            self.endings[ending] = ((len(ending), ranks[ending]), *shorter) if ending in ranks else shorter
        self._ends: dict[int, tuple] = {}
        self._follows: dict[tuple[int, int], bool] = {}
        self._heads: dict[bytes, list[int]] = {}

    def _merged(self, data: bytes, below: int) -> list[int]:
        """Encode a few bytes by merging the pair of lowest rank while that is less than `below`."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _edges(self, token: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
        """What stands at the token's left and right end while it is merged, each with the rank that ends it."""
        known = self._ends.get(token)
        if known is None:
            data = self.token_bytes[token]
            known = [(data, NEVER)], [(data, NEVER)]
            if len(data) > 1:
                first, last = self._merged(data, below=token)
                known[0].extend((part, min(until, token)) for part, until in self._edges(first)[0])
                known[1].extend((part, min(until, token)) for part, until in self._edges(last)[1])
            self._ends[token] = known
        return known

    def may_follow(self, left: int, right: int) -> bool:
        """Whether `right` can come after `left`: no merge across their border comes before those that make them.

        Of equal merges the leftmost is first, so one across the border
        gives way to an equal one in `left`, but not to one in `right`.
        """
        get, ranks = self.ranks.get, self.ranks
        for a, a_until in self._edges(left)[1]:
            for b, b_until in self._edges(right)[0]:
                rank = get(a + b)
                if rank is not None and rank < a_until and rank <= b_until and (len(b) == 1 or ranks[b] < a_until) and (len(a) == 1 or ranks[a] < b_until):
                    return False
        return True

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of `data`; `known` has the first entries."""
        last, endings, follows = list(known or ()), self.endings, self._follows
        if len(follows) > 4 * CACHE_SIZE:
            follows.clear()
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(end - 1, -1, -1):
                ending = endings.get(data[start:end])
                if ending is None:
                    break
                found = ending
            for size, token in found:
                if size == end:
                    break
                pair = last[end - size - 1], token
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self.may_follow(*pair)
                if fits:
                    break
            last.append(token)
        return last

    def replaced(self, data: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """`data` with data[start:end] replaced by `new`, and its table.

        Entries before the edit stay. Behind it they are computed only until
        they have agreed with the old ones for the length of the longest token.
        """
        edited, shift = data[:start] + new + data[end:], start + len(new) - end
        table = last[:start]
        while len(table) < len(edited):
            table = self.last_tokens(edited[: len(table) + self.longest], table)
            old = len(table) - shift
            if old - self.longest >= end and table[-self.longest :] == last[old - self.longest : old]:
                table += last[old:]
        return edited, table

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding that a table of last tokens stands for."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.token_bytes[out[-1]])
        return out[::-1]

    def encode_piece(self, data: bytes) -> list[int]:
        """Encode one piece; a piece that is itself a token is that token."""
        whole = self.ranks.get(data)
        return self.tokens(self.last_tokens(data, self._start(data))) if whole is None else [whole]

    def _start(self, data: bytes) -> list[int]:
        """The table of the longest of `data`'s first HEADS bytes; many pieces begin alike, so tables are kept."""
        known: list[int] = []
        for size in HEADS:
            if size >= len(data):
                break
            head = data[:size]
            table = self._heads.get(head)
            if table is None:
                if len(self._heads) >= CACHE_SIZE:
                    self._heads.clear()
                table = self._heads[head] = self.last_tokens(head, known)
            known = table
        return known

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


class UnsafeSplit(Exception):
    """A word that touches white space can't be encoded apart from its neighbours."""


class WordCache(dict):
    """What `encode` makes of a word with one space before it, kept for words seen again.

    A space between two characters that aren't white space always starts a
    new piece, so such words encode alike wherever they stand.
    """

    def __init__(self, encode, size: int = CACHE_SIZE):
        self.encode, self.size = encode, size

    def __missing__(self, word: str):
        if not word or word[0].isspace() or word[-1].isspace():
            raise UnsafeSplit
        if len(self) >= self.size:
            self.clear()
        found = self.encode(" " + word)
        if len(word) <= 64:
            self[word] = found
        return found

    def parts(self, text: str) -> list:
        """Parts whose concatenation is what `encode` makes of the text."""
        first, *words = text.split(" ")
        if not words or not first or first[-1].isspace():
            return [self.encode(text)]
        try:
            return [self.encode(first), *map(self.__getitem__, words)]
        except UnsafeSplit:
            return [self.encode(text)]


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(read_ranks(path))


class TextEncoder:
    """Encode texts: split by the pattern, each piece by its prefix table."""

    def __init__(self, vocab: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocab, self.split = vocab, regex.compile(pattern).findall
        self.words = WordCache(self._encode)
        self.pieces: dict[str, list[int]] = {}

    def _encode(self, text: str) -> tuple[int, ...]:
        out: list[int] = []
        for piece in self.split(text):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = self.vocab.encode_piece(piece.encode())
                if len(self.pieces) >= CACHE_SIZE:
                    self.pieces.clear()
                if len(piece) <= 64:
                    self.pieces[piece] = ids
            out += ids
        return tuple(out)

    def encode(self, text: str | None) -> list[int]:
        return list(chain.from_iterable(self.words.parts(text))) if text else []


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each Python process, so that its tasks share what they have encoded."""
    return TextEncoder(vocabulary(path))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text: doc_id and ids, one row for each row of `docs`.

    Repeated rows and null doc_ids stay as they are. A null text counts as
    empty and has no ids. Columns other than doc_id and text are ignored.
    """

    def make():
        encoder = text_encoder(ranks_path)
        return lambda rows: {"doc_id": rows["doc_id"], "ids": list(map(encoder.encode, rows["text"]))}

    return map_rows(docs.select("doc_id", "text"), make, "doc_id long, ids array<int>")


def check_round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every whole text, and keep hashes only, which takes little room.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256 (of the decoded bytes) for the rows that
    `encode_texts` returns.
    """

    def make():
        encoder = text_encoder(ranks_path)
        decimal = {rank: str(rank) for rank in encoder.vocab.token_bytes}
        sha256 = lambda data: hashlib.sha256(data).hexdigest()

        def work(rows):
            out = {"doc_id": rows["doc_id"], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            for text in rows["text"]:
                ids = encoder.encode(text)
                out["n_tokens"].append(len(ids))
                out["ids_sha256"].append(sha256(",".join(map(decimal.__getitem__, ids)).encode()))
                out["decoded_sha256"].append(sha256(encoder.vocab.decode(ids)))
            return out

        return work

    return map_rows(docs.select("doc_id", "text"), make, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, source: str) -> DataFrame:
    """Token counts and round-trip hashes of the documents under the multilingual vocabulary."""
    return check_round_trip(read_documents(spark, source), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
