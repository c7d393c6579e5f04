"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each text. The ledger keeps the
measurements and one bit for each rule that failed. A policy is a version of
the set of rules that count. It is applied to the ledger by a bit mask, and
so is the question what a policy would keep without one of its rules, so no
text is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm.texts import SPACE, let, read_documents, words_of
from shelfstat.plans.frames import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 3
MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

#: What each rule fails on. A rule's bit is its place here, so new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
#: The rules that count, by version of the policy.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in rules)


def _repeated_words(words: Column) -> Column:
    """How many words stand in a window of three words that the text has at least twice."""

    def covered(starts: Column) -> Column:
        """Words in the windows that begin at these sorted places."""
        last = F.size(starts) - 1
        return F.aggregate(
            F.sequence(F.lit(0), last), F.lit(0), lambda total, k: total + F.coalesce(F.least(F.lit(WINDOW), F.get(starts, k + 1) - starts[k]), F.lit(WINDOW))
        )

    def repeated(windows: Column) -> Column:
        """Places of the windows whose neighbour, sorted by hash, is equal."""
        same = lambda k, other: F.get(windows, other)["hash"] == windows[k]["hash"]
        places = F.filter(F.sequence(F.lit(0), F.size(windows) - 1), lambda k: same(k, k - 1) | same(k, k + 1))
        return F.sort_array(F.transform(places, lambda k: windows[k]["at"]))

    def count(hashes: Column) -> Column:
        windows = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(let(windows, repeated), covered))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda k: F.xxhash64(*[words[k + n] for n in range(WINDOW)]))
    return F.when(F.size(words) < WINDOW, 0).otherwise(let(hashes, count))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measurements of every whole text, as longs; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    without = lambda signs: F.char_length(F.translate(text, signs, ""))
    of_words = let(words_of(text), lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    measured = docs.select(
        "doc_id",
        without(SPACE).alias("word_chars"),
        (F.char_length(text) - without(SYMBOLS)).alias("n_symbols"),
        F.inline(F.array(of_words)).alias("n_words", "n_repeat_words"),
        of_lines.alias("of_lines"),
    ).select("*", "of_lines.*")
    return measured.select("doc_id", *[F.col(name).cast("long").alias(name) for name in MEASUREMENTS])


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and `failures` (one bit for each rule), one row for each row of `docs`.

    A null text counts as empty and fails the rule on few words. Columns other
    than doc_id and text are ignored.
    """
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in enumerate(RULES.values())]
    return measure(docs).withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def store_ledger(docs: DataFrame) -> DataFrame:
    """`ledger` written to the shared checkpoint folder and read back.

    Every policy and ablation applied to the result reads its few numbers for
    each text, and no text again.
    """
    return materialize(ledger(docs))


def passes(policy: str) -> Column:
    """Whether a ledger's row fails no rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: the texts that fail it, and those that only it rejects.

    Texts are first counted by their pattern of failures, of which there are
    few, whatever the size of the ledger.
    """
    counted = F.lit(mask(POLICIES[policy])).cast("long")
    patterns = entries.groupBy(F.col("failures").bitwiseAND(counted).alias("pattern")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask((rule,))).cast("long").alias("bit")) for rule in POLICIES[policy]]))
    by_rule = patterns.select("pattern", "n", rules.alias("r")).select("pattern", "n", "r.*")
    fails, alone = F.col("pattern").bitwiseAND(F.col("bit")) != 0, F.col("pattern") == F.col("bit")
    sums = [F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name) for name, condition in (("n_failed", fails), ("n_rejected_alone", alone))]
    return by_rule.groupBy("rule").agg(*sums)


def judge_documents(spark: SparkSession, source: str) -> DataFrame:
    """The ledger of the documents, with the verdicts of the base rules and of the current policy."""
    entries = store_ledger(read_documents(spark, source))
    base_failed = ~passes("base")
    verdicts = entries.withColumns({"base_failed": base_failed, "kept": passes("2")})
    return verdicts.select("doc_id", *MEASUREMENTS[:5], "base_failed", "kept", "failures", "n_lines")
