"""Quality rules as a short-circuit cascade.

Every rule is a column expression that is true for a text to reject.  The cheap counts of
:func:`text_counts` are returned for every document; the further rules only decide, so they
run as one ``CASE``: a text that one rule rejects is not looked at by the next.  Their order
comes from a sample: each rule is timed on it and its rejections are counted, and rules that
reject most per second go first.  The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
# Scripts that write words without spaces between them.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
# Ends of sentences and clauses; Thai and Lao have a space there.
STOPS = r"[.!?;:。！？；：؟۔؛।॥։።។။།]|(?<=[\p{IsThai}\p{IsLao}])\x20"


def text_counts(docs: DataFrame) -> DataFrame:
    """Add ``words`` and the base counts of each whole text; a null text has no words.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (``#*$%&|<>``);
    ``n_dup_lines`` (lines with a word that equal an earlier line); ``n_repeat_words`` (words
    inside a three-word window that the text holds twice or more, the first included).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = (docs.withColumn("words", computed_once(F.array_remove(F.split(text, SPACE), "")))
            .withColumn("n_words", F.size("words").cast("bigint"))
            .withColumn("word_chars", F.length(F.array_join("words", "")).cast("bigint"))
            .withColumn("n_symbols", (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("bigint"))
            .withColumn("lines", lines)
            .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"))
            .drop("lines"))
    # A window is one number: its hash, with its place in the low bits.  Sorted, equal windows
    # are neighbours; those that agree in the hash's bits are then compared word by word.
    size = F.pow(F.lit(2), F.length(F.bin("n_words"))).cast("bigint")
    docs = docs.withColumn("size", size).withColumn("windows", computed_once(F.sort_array(F.transform(
        F.slice("words", F.lit(1), F.greatest(F.col("n_words") - 2, F.lit(0)).cast("int")),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
        .bitwiseAND(-F.col("size")).bitwiseOR(i.cast("bigint"))))))

    def near(x: Column, y: Column) -> Column:
        return x.bitwiseXOR(y).between(F.lit(0), F.col("size") - 1)

    docs = docs.withColumn("alike", computed_once(F.filter("windows", lambda x, i: near(x, F.get("windows", i + 1))
                                                    | near(x, F.get("windows", i - 1))))).drop("windows")

    def same(x: Column, y: Column) -> Column:
        def word(window: Column, k: int) -> Column:
            return F.get("words", window.bitwiseAND(F.col("size") - 1).cast("int") + k)
        return near(x, y) & (word(x, 0) == word(y, 0)) & (word(x, 1) == word(y, 1)) & (word(x, 2) == word(y, 2))

    docs = docs.withColumn("places", computed_once(F.transform(
        F.filter("alike", lambda x, i: same(x, F.get("alike", i + 1)) | same(x, F.get("alike", i - 1))),
        lambda x: x.bitwiseAND(F.col("size") - 1)))).drop("alike", "size")
    covered = F.array_distinct(F.concat("places", F.transform("places", lambda p: p + 1), F.transform("places", lambda p: p + 2)))
    return docs.withColumn("n_repeat_words", computed_once(F.size(covered).cast("bigint"))).drop("places")


def computed_once(value: Column) -> Column:
    """The same value, computed once per row.

    Spark copies a deterministic expression to where it is used, filters and the lambdas of the
    next step included, which would then compute it for every word.  A term that depends on the task prevents that.
    """
    return F.when(F.spark_partition_id() >= 0, value)


def base_failed() -> Column:
    """Too short, or mostly repeated word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def default_rules() -> dict[str, Column]:
    """Rules on the counts and words; each is true for a text to reject.

    Bounds are far from running prose in any script, with or without upper and lower case.  A text is judged by the
    share of its words, so a few odd lines in a clean text do not reject it.
    """
    text, n = F.col("text"), F.col("n_words")
    upper = F.length(F.regexp_replace(text, r"\P{Lu}+", ""))
    lower = F.length(F.regexp_replace(text, r"\P{Ll}+", ""))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", ""))
    spaced = F.length(F.regexp_replace(text, rf"[\x20\x09-\x0D{UNSPACED}]+", ""))
    return {
        "symbols": F.col("n_symbols") * 5 > n,
        "word_length": (F.col("word_chars") < 2 * n) | ((F.col("word_chars") > 20 * n) & (spaced > 20 * n)),
        "repeated_lines": F.col("n_dup_lines") * 2 > F.size(F.split(text, "\n")),
        "shouting": (upper > lower),
        # Letters with case are counted already, and are enough in most texts.
        "few_letters": ((upper + lower) * 2 < F.col("word_chars")) & (letters * 2 < F.col("word_chars")),
        "no_sentences": F.regexp_count(text, F.lit(STOPS)) * 200 < n,
        "few_distinct_words": F.size(F.array_distinct("words")) * 20 < F.least(n, F.lit(1000)),
    }


def order_rules(docs: DataFrame, rules: dict[str, Column], sample_rows: int = 2000) -> list[str]:
    """Rule names by rejections per second on a sample of at most ``sample_rows`` documents.

    The rows come from the start of the table's partitions; an order fitted to an unlike
    sample costs time and nothing else.
    """
    # The limit comes before the counts, which are then computed for the sample alone and by all cores.
    some = docs.limit(sample_rows).repartition(docs.sparkSession.sparkContext.defaultParallelism)
    rows = text_counts(some).withColumn("base_failed", base_failed()).persist()
    try:
        sample = rows.where("not base_failed")
        seconds = {"": 0.0}
        rejected = {}
        for name, rule in {"": F.lit(False), **rules}.items():
            began = time.perf_counter()
            rejected[name] = sample.agg(F.count_if(rule)).first()[0]
            seconds[name] = time.perf_counter() - began
        gain = {name: (rejected[name] + 0.5) / max(seconds[name], 1e-3) for name in rules}
    finally:
        rows.unpersist()
    return sorted(rules, key=gain.get, reverse=True)


def judge_quality(docs: DataFrame, rules: dict[str, Column] | None = None, sample_rows: int = 2000) -> DataFrame:
    """Add the base counts, ``base_failed`` and ``kept`` to each document.

    A null or empty text has no words and fails.  Columns of ``docs`` that clash with the
    added ones are replaced; rows are neither merged nor dropped, whatever repeats in them.
    """
    rules = default_rules() if rules is None else rules
    counted = text_counts(docs).withColumn("base_failed", base_failed())
    order = order_rules(docs, rules, sample_rows)
    kept = F.when(F.col("base_failed"), F.lit(False))
    for name in order:
        kept = kept.when(rules[name], F.lit(False))
    return counted.withColumn("kept", computed_once(kept.otherwise(F.lit(True)))).drop("words")
