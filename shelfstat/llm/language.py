"""Tell the language of a text: word first, then ever shorter character n-grams.

A known word counts with the logarithm of its frequency in each language. A
word not seen in learning counts with the mean over its longest known
n-grams. The language with the largest sum wins, and the score is its
probability beside the others.
"""

from __future__ import annotations

import dataclasses

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm.texts import fold, learning_rows, map_rows, read_documents

UNDETERMINED = "und"
LONGEST = 5
WORD = regex.compile(r"\p{L}+")
#: Words that a task keeps the scores of until it starts anew.
CACHE_SIZE = 300_000


@dataclasses.dataclass(frozen=True)
class Frequencies:
    """Log frequencies of words or n-grams in the languages that have them.

    `rows` numbers the terms. The entries of a term are those from its number
    in `starts` to the next: a language, and by how much the term's log
    frequency is above `absent`, that of a term which the language doesn't have.
    """

    rows: dict[str, int]
    starts: np.ndarray
    languages: np.ndarray
    gains: np.ndarray
    absent: np.ndarray

    def mean(self, rows: list[int]) -> np.ndarray:
        """The log frequency in each language, as a mean over terms."""
        total = np.zeros(len(self.absent), np.float32)
        for row in rows:
            entries = slice(self.starts[row], self.starts[row + 1])
            total[self.languages[entries]] += self.gains[entries]
        return self.absent + total / len(rows)


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    words: Frequencies
    grams: Frequencies

    def word_score(self, word: str) -> np.ndarray:
        row = self.words.rows.get(word)
        if row is not None:
            return self.words.mean([row])
        padded, rows = f"_{word}_", self.grams.rows
        for n in range(LONGEST, 0, -1):
            known = [rows[g] for g in (padded[i : i + n] for i in range(len(padded) - n + 1)) if g in rows]
            if known:
                return self.grams.mean(known)
        return np.zeros(len(self.languages), np.float32)


class Predictor(dict):
    """Predict languages, keeping each word's row in a table of scores."""

    def __init__(self, model: LanguageModel):
        self.model, self.scores = model, np.empty((CACHE_SIZE, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        self.scores[len(self)] = self.model.word_score(word)
        self[word] = at = len(self)
        return at

    def predict(self, text: str | None) -> tuple[str, float]:
        words = WORD.findall((text or "").lower())
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.model.languages))
        for start in range(0, len(words), CACHE_SIZE // 4):
            some = words[start : start + CACHE_SIZE // 4]
            if len(self) + len(some) > CACHE_SIZE:
                self.clear()
            total += self.scores[[self[w] for w in some]].sum(0, dtype=np.float64)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def learn(labelled: DataFrame, limit: int = 20_000) -> LanguageModel:
    """Learn from rows of doc_id, text and lang.

    Rows without text or lang are left out. Of more than `limit` documents
    about that many are used, and the model keeps all their words and n-grams.
    Without any row it knows no language. Of languages that fit a text equally
    well, the first in alphabetical order is predicted.
    """
    rows = learning_rows(labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang"), limit)
    word = F.explode(F.split(F.lower("text"), r"[^\p{L}]+"))
    words = rows.select("lang", word.alias("term")).where("term != ''").groupBy("lang", "term").agg(F.count("*").alias("n")).checkpoint()
    padded = words.select("lang", "n", F.concat(F.lit("_"), "term", F.lit("_")).alias("p"))
    every = f"explode(flatten(transform(sequence(1, {LONGEST}), k -> transform(sequence(1, greatest(1, length(p) - k + 1)), i -> substring(p, i, k)))))"
    grams = padded.select("lang", "n", F.expr(every).alias("term")).groupBy("lang", "term").agg(F.sum("n").alias("n"))

    languages = sorted(row.lang for row in words.select("lang").distinct().collect())

    def log_frequencies(counts: pa.Table) -> Frequencies:
        """Every term counts half a time more than it was seen, in every language."""
        terms = counts["term"].combine_chunks().dictionary_encode()
        row, n = terms.indices.to_numpy(), counts["n"].to_numpy()
        lang = pc.index_in(counts["lang"], pa.array(languages, pa.string())).to_numpy()
        order, size = np.argsort(row, kind="stable"), len(terms.dictionary)
        starts = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=size))])
        totals = np.bincount(lang, n, len(languages)) + 0.5 * size
        gains = np.log(2 * n[order] + 1).astype(np.float32)
        return Frequencies(dict(zip(terms.dictionary.to_pylist(), range(size))), starts, lang[order], gains, np.log(0.5 / totals).astype(np.float32))

    if not languages:
        none = np.empty(0, np.int32)
        return LanguageModel([], *[Frequencies({}, none, none, none, none)] * 2)
    return LanguageModel(languages, *(log_frequencies(counts.select("lang", "term", "n").toArrow()) for counts in (words, grams)))


def predict_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred and score, one row for each row of `docs`.

    A text that is null or has no letter gets `und` and a score of 0.
    Columns other than doc_id and text are ignored.
    """

    def make():
        predictor = Predictor(model)

        def work(rows):
            found = [predictor.predict(text) for text in rows["text"]]
            return {"doc_id": rows["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

        return work

    return map_rows(docs.select("doc_id", "text"), make, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.3) -> DataFrame:
    """The rows of `docs`, with all columns, whose text has a language with a score of `least` or more."""

    @F.pandas_udf("boolean")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        predictor = Predictor(model)
        for texts in batches:
            found = map(predictor.predict, texts)
            yield pd.Series([lang != UNDETERMINED and score >= least for lang, score in found], dtype=bool)

    return docs.where(identified("text"))


def predict_documents(spark: SparkSession, source: str) -> DataFrame:
    """The language of the documents, learned from three of four folds.

    held_out marks the documents of the fold that wasn't learned from.
    """
    docs = read_documents(spark, source)
    held_out = fold("doc_id", 4) == 2
    return predict_texts(docs, learn(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
