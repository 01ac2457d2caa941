"""Quality rules whose cutoffs are chosen to reject few good documents, with a guarantee.

Each rule compares one measure of a document with a cutoff.  Documents labelled as good are
the holdout: in every stratum and for every rule, cutoffs are tried from the loosest to the
tightest, and an exact binomial test asks whether the share of good documents over the
cutoff is below the allowed one.  The last cutoff before the first failed test is used.

Testing in a fixed order needs no correction for the number of cutoffs.  The number of rules
and strata is corrected for, and the allowed share is split among the rules.  So with
probability ``1 - risk`` no stratum loses more than ``allowed`` of its good documents.  A
stratum with too few labels to prove that gets no cutoff, and keeps its documents.

Everything here is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import materialize

#: Measures and their cutoffs, from the loosest to the tightest.
RULES: dict[str, tuple[str, tuple[float, ...]]] = {
    "symbols": ("try_divide(n_symbols, n_words)", (8.0, 4.0, 2.5, 1.5, 1.0, 0.75, 0.5, 0.35, 0.25, 0.15, 0.1, 0.05)),
    "lines": ("try_divide(n_dup_lines, n_lines)", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05)),
    "repeats": ("try_divide(n_repeat_words, n_words)", (0.9, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05)),
    "word_length": ("try_divide(word_chars, n_words)", (50.0, 30.0, 20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.0)),
}
_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, also where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def _words_in_repeats(hashes: Column) -> Column:
    """Number of words inside windows that occur more than once, from the hash of each window in order."""
    numbered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(windows: Column) -> Column:
        return F.filter(
            windows,
            lambda w, at: ((at > 0) & (F.get(windows, at - 1)["h"] == w["h"]))
            | F.coalesce(F.get(windows, at + 1)["h"] == w["h"], F.lit(False)),
        )

    starts = F.sort_array(F.transform(_let(numbered, repeated), lambda w: w["i"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(-_WINDOW).alias("last")),
        lambda done, at: F.struct(
            (done["words"] + F.least(F.lit(_WINDOW), at - done["last"])).alias("words"), at.alias("last")
        ),
        lambda done: done["words"],
    )


def measure(docs: DataFrame, *keep: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every ``text``, beside the columns ``keep``.

    Words are runs without white space.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select(
        *keep,
        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("_words"),
        F.length(F.translate(text, _SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: F.translate(line, _SPACE, "") != "").alias("_lines"),
    )
    counted = words.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") >= _WINDOW, F.transform("_words", lambda w: F.xxhash64(w))).alias("_hashes"),
    )
    windows = counted.withColumn(
        "_windows",
        _let(
            F.col("_hashes"),
            lambda hashes: F.transform(
                F.sequence(F.lit(1), F.size(hashes) - (_WINDOW - 1)),
                lambda i: F.xxhash64(F.slice(hashes, i, _WINDOW)),
            ),
        ),
    )
    none = F.col("_windows").isNull() | (F.size("_windows") == F.size(F.array_distinct("_windows")))
    repeats = F.when(none, 0).otherwise(_words_in_repeats(F.col("_windows"))).cast("long")
    return windows.withColumn("n_repeat_words", repeats).drop("_hashes", "_windows")


def binomial_tail(n: Column, k: Column, share: float) -> Column:
    """Chance of ``k`` or fewer successes in ``n`` trials of probability ``share``, for ``k`` up to the mean."""
    odds = F.lit(share / (1 - share))
    first = n * F.log1p(F.lit(-share))
    start = F.struct(first.alias("term"), first.alias("sum"))

    def add(done: Column, i: Column) -> Column:
        term = done["term"] + F.log((n - i + 1) / i * odds)
        larger, smaller = F.greatest(done["sum"], term), F.least(done["sum"], term)
        return F.struct(term.alias("term"), (larger + F.log1p(F.exp(smaller - larger))).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, start, add, lambda done: F.exp(done["sum"]))


def choose_cutoffs(good: DataFrame, allowed: float = 0.02, risk: float = 0.05) -> DataFrame:
    """One row for each ``stratum`` of measured good documents, with a cutoff column for each rule (or null)."""
    levels = [
        F.struct(
            F.lit(name).alias("rule"),
            # How many cutoffs the document is over: it fails cutoff number 1 to `over` from the tight end.
            sum((F.expr(measure) > c).cast("int") for c in cutoffs).alias("over"),
        )
        for name, (measure, cutoffs) in RULES.items()
    ]
    counts = (
        good.where("n_words > 0")
        .select("stratum", F.inline(F.array(*levels)))
        .groupBy("stratum", "rule", "over")
        .count()
        .groupBy("stratum", "rule")
        .agg(F.sum("count").alias("n"), F.map_from_entries(F.collect_list(F.struct("over", "count"))).alias("by_level"))
    )
    cutoffs = F.create_map(*[F.lit(x) for name, (_, c) in RULES.items() for x in (name, list(c))])
    tried = counts.select("stratum", "rule", "n", "by_level", F.posexplode(cutoffs[F.col("rule")]).alias("place", "cutoff"))
    size = F.create_map(*[F.lit(x) for name, (_, c) in RULES.items() for x in (name, len(c))])[F.col("rule")]
    # Over cutoff number `place` from the loose end are those that are over at least `size - place` cutoffs.
    rejected = F.aggregate(
        F.map_entries("by_level"),
        F.lit(0).cast("long"),
        lambda done, e: done + F.when(e["key"] >= size - F.col("place"), e["value"]).otherwise(0),
    )
    share = allowed / len(RULES)
    tests = good.select("stratum").distinct().agg((F.count("*") * len(RULES)).alias("tests"))
    passed = F.when(F.col("rejected") <= F.col("n") * share, binomial_tail(F.col("n"), F.col("rejected"), share) <= risk / F.col("tests"))
    looser = Window.partitionBy("stratum", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    proved = (
        tried.withColumn("rejected", rejected)
        .join(F.broadcast(tests))
        .withColumn("passed", F.coalesce(passed, F.lit(False)))
        .withColumn("all_passed", F.min("passed").over(looser))
    )
    return proved.groupBy("stratum").agg(
        *[F.min(F.when((F.col("rule") == name) & F.col("all_passed"), F.col("cutoff"))).alias(f"_{name}") for name in RULES]
    )


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: Column) -> DataFrame:
    """Measures of every document, ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  ``stratum`` is a column of ``docs``
    with few values; null is a stratum of its own.  Documents with fewer than 20 words, or
    with over 30 % of their words in repeated windows, fail whatever the labels say.
    """
    keyed = docs.select("doc_id", "text", F.coalesce(stratum.cast("string"), F.lit("")).alias("stratum"))
    measured = materialize(measure(keyed, "doc_id", "stratum"), "quality-measures")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    good = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = choose_cutoffs(measured.where(~F.col("base_failed")).join(good, "doc_id", "left_semi"))
    over = [F.coalesce(F.expr(measure) > F.col(f"_{name}"), F.lit(False)) for name, (measure, _) in RULES.items()]
    rejected = over[0]
    for rule in over[1:]:
        rejected = rejected | rule
    # A row for each stratum.
    return measured.join(F.broadcast(cutoffs), "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~rejected).alias("kept"),
    )
