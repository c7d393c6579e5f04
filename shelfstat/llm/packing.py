"""Pack documents into sequences of a fixed number of tokens, by the sum-of-squares rule.

Let N(g) be the number of open sequences with g free tokens. Each piece goes
where it makes the sum of N(g)² smallest, a new sequence included. That keeps
the gaps spread over many sizes, so that later pieces find one that fits.

Every group of pieces is packed by one task. A group has a bounded number of
pieces however many documents there are, and leaves few sequences unfilled.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm.bpe import SPLIT_PATTERN, WordCache, read_ranks
from shelfstat.llm.texts import map_rows, read_documents

#: The id after each document's last token.
SEPARATOR = np.uint32(0).tobytes()
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def token_words(ranks_path: str) -> WordCache:
    """Token ids as little-endian unsigned 32-bit numbers, by word."""
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})
    return WordCache(lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes())


def token_pieces(docs: DataFrame, ranks_path: str, size: int) -> DataFrame:
    """Every document's tokens and a closing 0, cut into pieces of `size` tokens if it is longer.

    The first piece takes the remainder. One row per piece: doc_id, piece
    (from 0), start, length, ids_crc32. A null text counts as empty.
    """

    def make():
        words = token_words(ranks_path)

        def work(rows):
            out = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                ids = b"".join(words.parts(text or "")) + SEPARATOR
                total = len(ids) // 4
                start, end = 0, total % size or size
                for piece in range(-(-total // size)):
                    for name, value in zip(out, (doc_id, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end]))):
                        out[name].append(value)
                    start, end = end, end + size
            return out

        return work

    return map_rows(docs.select("doc_id", "text"), make, PIECES)


def sum_of_squares(lengths: np.ndarray, order: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the place in it of each piece, placed in the order given."""
    gaps = np.zeros(size + 1, np.int64)  # N(g); a full sequence's gap of 0 isn't counted
    open_at: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    for i in order:
        length = int(lengths[i])
        # By how much the sum of squares grows if N(rest + length) falls by one and N(rest) rises by one.
        growth = 2 * (gaps[: size + 1 - length] - gaps[length:]) + 2
        growth[0] = 1 - 2 * gaps[length]
        growth[gaps[length:] == 0] = np.iinfo(np.int64).max
        rest = int(growth.argmin())
        if growth[rest] <= (2 * gaps[size - length] + 1 if length < size else 0):
            where = open_at[rest + length].pop()
            gaps[rest + length] -= 1
        else:
            rest, where = size - length, made
            made += 1
        sequence[i], offset[i] = where, size - length - rest
        if rest:
            open_at[rest].append(where)
            gaps[rest] += 1
    return sequence, offset


def pack_lengths(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack by the sum-of-squares rule in several orders, and keep the result with the fewest sequences.

    In a random order nearly all sequences get full; the shortest pieces,
    kept for the end, fill those still open. Few pieces pack best by length.
    """
    shuffled = np.random.default_rng(0).permutation(len(lengths))
    by_length = shuffled[np.argsort(-lengths[shuffled], kind="stable")]
    packed = []
    for last in (0.1, 0.2, 1.0):
        kept = by_length[len(lengths) - round(last * len(lengths)) :]
        order = np.concatenate([shuffled[~np.isin(shuffled, kept)], kept])
        packed.append(sum_of_squares(lengths, order, size))
    return min(packed, key=lambda found: found[0].max(initial=-1))


def pack(pieces: DataFrame, size: int, group_size: int = 100_000) -> DataFrame:
    """Give each piece (any columns, and `length` from 1 to `size`) a sequence_id and an offset.

    Groups of about `group_size` pieces are packed apart; their sequences
    have ids of their own.
    """
    groups = 1 + pieces.count() // group_size
    schema = f"{PIECES}, sequence_id long, offset long"

    def work(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group = group.drop_columns("packed_in")
        sequence, offset = pack_lengths(group["length"].to_numpy(), size)
        return group.append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32))).append_column("offset", pa.array(offset))

    in_groups = pieces.withColumn("packed_in", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return in_groups.groupBy("packed_in").applyInArrow(work, schema)


def pack_texts(docs: DataFrame, ranks_path: str, size: int = 2048) -> DataFrame:
    """Pack whole texts into as few sequences of at most `size` tokens as the rule finds.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. A null text is packed as its closing 0 alone.
    Repeated rows are packed as often as they come, null doc_ids too. Columns
    other than doc_id and text are ignored. The pieces are stored in the
    checkpoint folder, so that texts are encoded once.
    """
    return pack(token_pieces(docs, ranks_path, size).checkpoint(), size)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, source: str) -> DataFrame:
    """The documents packed into sequences of 2,048 tokens."""
    return pack_texts(read_documents(spark, source), default_ranks())
