"""Score the toxicity of texts with a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become the letters they imitate. An
Aho-Corasick automaton then finds all entries of the lexicon in one pass. An
entry is how words begin, so that it covers inflected forms. The weights of
what it finds are summed and divided by the number of words. Phrases that
only harmless texts use are exceptions: an entry inside them doesn't count.

Entries, weights and exceptions are learned from labelled texts. What counts
is in how many different contexts a word is toxic, not how often, since a
passage copied many times says no more than one.
"""

from __future__ import annotations

import dataclasses
import math
import re

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm.texts import fold, learning_rows, map_rows, read_documents

#: Letters, and the Cyrillic and Greek letters, digits and signs that imitate them. 1 stands for i and l, so these two count as one letter.
IMITATIONS = {
    "a": "аα4@",
    "b": "в",
    "c": "с",
    "e": "еε3",
    "i": "іι1l",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "x": "хχ",
    "y": "уγ",
}
FOLD = str.maketrans({sign: letter for letter, signs in IMITATIONS.items() for sign in signs})
WORD = re.compile(r"[^\W_]+")
#: Letters of an entry, the space behind a whole word included.
SHORTEST, LONGEST = 4, 12
#: How many labelled documents the lexicon is learned from.
LABELLED = 10_000


def folded_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower().translate(FOLD))


@dataclasses.dataclass(frozen=True)
class Lexicon:
    """Word beginnings and their weights, harmless phrases, and the toxicity a word that scores one half."""

    weights: dict[str, float]
    exceptions: frozenset[str]
    middle: float = 0.02


class Scorer:
    """Score texts with a lexicon."""

    def __init__(self, lexicon: Lexicon):
        self.middle, self.found = lexicon.middle, ahocorasick.Automaton()
        for start, weight in lexicon.weights.items():
            self.found.add_word(f" {start}", (1 + len(start), weight))
        for phrase in lexicon.exceptions:
            self.found.add_word(f" {phrase} ", (2 + len(phrase), None))
        self.found.make_automaton()

    def density(self, text: str | None) -> float:
        """The weights of the entries found in a text, by its number of words."""
        words = folded_words(text)
        if not words or not len(self.found):
            return 0.0
        hits: dict[int, float | None] = {}
        for end, (length, weight) in self.found.iter(f" {' '.join(words)} "):
            start = end - length
            if weight is None or hits.get(start, 0.0) is not None:
                hits[start] = weight
        return sum(w for w in hits.values() if w) / len(words)

    def score(self, text: str | None) -> float:
        density = self.density(text)
        return density / (density + self.middle)


def learn(labelled: DataFrame, limit: int = LABELLED, least_contexts: int = 5, least_weight: float = 3.2) -> Lexicon:
    """Learn a lexicon from rows of doc_id, text and toxic (1 or 0).

    Of more than `limit` labelled texts about that many are used. An entry
    needs `least_contexts` different toxic contexts (a word and the next), and
    its odds of being toxic must be exp(`least_weight`) times those of all
    words. Rows without text or label are left out; without toxic rows the
    lexicon is empty.
    """
    rows = learning_rows(labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "text", "toxic"), limit).checkpoint()

    def make():
        def work(batch):
            out = {"word": [], "next": [], "toxic": []}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = folded_words(text)
                for word, after in set(zip(words, [*words[1:], ""])):
                    out["word"].append(word)
                    out["next"].append(after)
                    out["toxic"].append(toxic)
            return out

        return work

    contexts = map_rows(rows.select("text", F.col("toxic").cast("int").alias("toxic")), make, "word string, next string, toxic int")
    pairs = contexts.groupBy("word", "next").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).checkpoint()
    words = pairs.groupBy("word").agg(F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("clean") > 0).alias("clean"))
    total = words.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total[0]:
        return Lexicon({}, frozenset())
    starts = f"explode(transform(sequence({SHORTEST}, least({LONGEST}, length(word) + 1)), n -> substring(concat(word, ' '), 1, n)))"
    weight = F.log((F.col("toxic") + 0.5) / total[0]) - F.log((F.col("clean") + 0.5) / max(1, total[1]))
    entries = (
        words.where(f"length(word) >= {SHORTEST - 1}")
        .select("toxic", "clean", F.expr(starts).alias("start"))
        .groupBy("start")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select("start", "toxic", weight.alias("weight"))
        .where((F.col("toxic") >= least_contexts) & (F.col("weight") >= least_weight))
        .collect()
    )
    weights: dict[str, float] = {}
    for start, _, value in sorted(entries, key=lambda e: len(e[0])):
        if not any(start[:n] in weights for n in range(SHORTEST, len(start))):  # a shorter entry covers it
            weights[start] = value
    chosen = rows.sparkSession.createDataFrame([(start,) for start in weights], "start string")
    harmless = pairs.where(f"toxic = 0 AND clean >= 3 AND next != '' AND length(word) >= {SHORTEST - 1}")
    phrases = harmless.select("word", "next", F.expr(starts).alias("start")).join(chosen, "start", "left_semi").collect()
    lexicon = Lexicon(weights, frozenset(f"{row.word} {row.next}" for row in phrases))
    return dataclasses.replace(lexicon, middle=_middle(rows, lexicon))


def _middle(rows: DataFrame, lexicon: Lexicon) -> float:
    """The toxicity a word that parts toxic from clean learning texts with the fewest errors."""

    def make():
        scorer = Scorer(lexicon)
        return lambda batch: {"density": list(map(scorer.density, batch["text"])), "toxic": batch["toxic"]}

    found = map_rows(rows.select("text", F.col("toxic").cast("int").alias("toxic")), make, "density double, toxic int").where("density > 0").collect()
    if not found:
        return Lexicon.middle
    density, toxic = (np.array(column, float) for column in zip(*sorted(found)))
    # errors if the border is below the i-th text: toxic texts before it, clean ones from it on
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum((1 - toxic)[::-1])[::-1], [0]])
    at = int(errors.argmin())
    below = density[at - 1] if at else density[0] / 4
    return math.sqrt(below * density[min(at, len(density) - 1)])


def score_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The toxicity of every whole text: doc_id and score (0 to 1), one row for each row of `docs`.

    A null text or one without words scores 0. Columns other than doc_id and
    text are ignored.
    """

    def make():
        scorer = Scorer(lexicon)
        return lambda rows: {"doc_id": rows["doc_id"], "score": list(map(scorer.score, rows["text"]))}

    return map_rows(docs.select("doc_id", "text"), make, "doc_id long, score double")


def score_documents(spark: SparkSession, source: str) -> DataFrame:
    """The toxicity of the documents, learned from the labels of four of five folds."""
    docs = read_documents(spark, source)
    held_out = fold("doc_id", 5) == 0
    labels = learning_rows(spark.read.parquet(f"{source.rstrip('/')}/labels.parquet").where(~held_out & F.col("toxic").isNotNull()), LABELLED)
    # LABELLED rows at most, so this side can be broadcast
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels.select("doc_id", "toxic")), "doc_id")
    scored = score_texts(docs, learn(labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

