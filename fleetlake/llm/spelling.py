"""Spelling variants: words one edit apart, each tied to its more frequent form.

Two words one edit apart share a first or a last half, so words are dealt by their halves.  Each
group is then a sorted list that is scanned with the edit-distance recurrence.  Neighbours in the
list share a prefix, and the matrix rows of that prefix are worked out once for all words that have
it.  Only three cells of a row can hold 1 or less; when none does, every word with that prefix is
skipped.  All words of a group are looked up together, so a step is a few array operations.

Groups over ``BLOCK`` words are cut into blocks, and every pair of blocks is compared in a task of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.session import materialize

#: Words of a group that are compared in one task.
BLOCK = 20_000
#: Characters of words that a task takes together, and words looked up at once.
TOGETHER, LOOKED_UP = 2_000_000, 20_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GROUP = ["length", "backward", "half", "block", "other"]


def latin_words(text: Column | str) -> Column:
    """Runs of the letters A to Z and U+00C0 to U+00FF in a text, with A to Z in lower case.

    A null text has none.
    """
    runs = F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return F.coalesce(runs, F.array().cast("array<string>"))


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from ``low[i]`` up to ``high[i]``, and its ``i``."""
    sizes = high - low
    source = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(source)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[source], source


def _next_prefixes(node: np.ndarray, cells: np.ndarray, near: np.ndarray, begin: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefixes one letter longer that can still be within one edit, and the row that each comes from.

    A row without an edit so far goes on with any letter, others only with one of ``near``.
    """
    clean = np.flatnonzero(cells[:, 1] == 0)
    nodes, source = _expand(begin[node[clean]], begin[node[clean] + 1])
    found = [(nodes, clean[source])]
    open_cells = (cells == 1) & (cells[:, 1:2] != 0)
    open_cells[:, 1] &= ~(open_cells[:, 0] & (near[:, 0] == near[:, 1]))
    open_cells[:, 2] &= ~(open_cells[:, 0] & (near[:, 0] == near[:, 2])) & ~(open_cells[:, 1] & (near[:, 1] == near[:, 2]))
    for cell in range(3):
        row = np.flatnonzero(open_cells[:, cell])
        wanted = node[row] << 21 | near[row, cell]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        there = keys[at] == wanted
        found.append((at[there], row[there]))
    return np.concatenate([n for n, _ in found]), np.concatenate([r for _, r in found])


def _next_row(cells: np.ndarray, letter: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The three cells of the next row of the edit matrix, for a prefix that goes on with ``letter``."""
    row = cells + (near != letter[:, None])
    row[:, 0] = np.minimum(row[:, 0], cells[:, 1] + 1)
    row[:, 1] = np.minimum(np.minimum(row[:, 1], cells[:, 2] + 1), row[:, 0] + 1)
    row[:, 2] = np.minimum(row[:, 2], row[:, 1] + 1)
    return row


def one_edit_apart(words: np.ndarray, group: np.ndarray, size: np.ndarray, length: int, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of words in one group that are one edit apart.

    Words are sorted by group and then by letters, distinct within a group, and ``length`` or
    ``length + 1`` letters long; those of a group have the first ``shared`` letters in common.  The
    first of a pair always has ``length`` letters, so pairs of that length come in both directions.
    """
    width = length + 2
    letters = words.astype(f"U{width}").view(np.uint32).reshape(len(words), width)
    letters = np.where(np.arange(width) < size[:, None], letters + 1, 0)  # 0 is the end of a word
    around = np.pad(letters, ((0, 0), (1, 0)))
    common = np.zeros(len(words), np.int64)
    common[1:] = np.where(group[1:] == group[:-1], (letters[1:] != letters[:-1]).argmax(axis=1), -1)
    common[0] = -1
    # Where words with another prefix of so many letters begin, and which longer prefixes go on from it.
    bounds = {depth: np.append(np.flatnonzero(common < depth), len(words)) for depth in range(shared, length + 2)}
    longer = {}
    for depth in range(shared, length + 1):
        starts, below = bounds[depth], bounds[depth + 1]
        parent = np.searchsorted(starts, below[:-1], side="right") - 1
        longer[depth] = np.searchsorted(below, starts), parent << 21 | letters[below[:-1], depth]
    short = np.flatnonzero(size == length)
    found = [(short[:0], short[:0])]
    for first in range(0, len(short), LOOKED_UP):
        query = short[first : first + LOOKED_UP]
        node = np.searchsorted(bounds[shared], query, side="right") - 1
        # The row's cells for one letter of the query less than the prefix has, as many, and one more.
        cells = np.tile(np.array([1, 0, 1], np.int8), (len(query), 1))
        for depth in range(shared, length + 1):
            if depth == length:
                word = bounds[depth][node]
                hit = (cells[:, 1] == 1) & (size[word] == length)
                found.append((query[hit], word[hit]))
            near = around[:, depth : depth + 3]
            node, source = _next_prefixes(node, cells, near[query], *longer[depth])
            query = query[source]
            letter = letters[bounds[depth + 1][node], depth]
            cells = _next_row(cells[source], letter, near[query])
            alive = (cells.min(axis=1) <= 1) & (letter != 0)
            node, query, cells = node[alive], query[alive], cells[alive]
        hit = cells[:, 0] == 1
        found.append((query[hit], bounds[length + 1][node[hit]]))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _near_in(rows: pd.DataFrame) -> pd.DataFrame:
    """Number of near words and the best one for each word, in groups of one length and direction."""
    length, backward = int(rows["length"].iloc[0]), bool(rows["backward"].iloc[0])
    half = length // 2
    texts = rows["word"].to_numpy(dtype=object)
    words = texts.astype(f"U{length + 1}")
    turned = np.array([w[::-1] for w in texts], words.dtype) if backward else words
    group, size, n, mine = (rows[c].to_numpy() for c in ("group", "size", "n", "mine"))
    order = np.lexsort((turned, group))
    i, j = one_edit_apart(turned[order], group[order], size[order], length, length - half if backward else half)
    i, j = order[i], order[j]
    # Words of one block meet in the group that pairs the block with itself.
    new = (rows["block"] == rows["other"]).to_numpy()[i] | (mine[i] != mine[j])
    if backward:  # Pairs that share the first half too are found there.
        first = words.astype(f"U{max(half, 1)}")
        new &= (first[i] != first[j]) & (half > 0)
    i, j = i[new], j[new]
    longer = size[j] > length
    i, j = np.concatenate([i, j[longer]]), np.concatenate([j, i[longer]])
    order = np.lexsort((words[j], -n[j], i))
    i, j = i[order], j[order]
    at, first, count = np.unique(i, return_index=True, return_counts=True)
    return pd.DataFrame({"word": texts[at], "n_near": count, "near": texts[j[first]], "near_n": n[j[first]]})


def _near_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Scan whole groups, as many together as fit; rows come sorted by group."""
    held: list[pd.DataFrame] = []
    characters = groups = 0
    last = None

    def done(rows: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, alike in pd.concat(rows).groupby(["length", "backward"], sort=False):
            yield _near_in(alike)

    for frame in frames:
        if frame.empty:
            continue
        keys = frame[GROUP]
        begins = (keys != keys.shift()).any(axis=1).to_numpy()
        begins[0] = last != tuple(keys.iloc[0])
        last = tuple(keys.iloc[-1])
        frame["group"] = groups + np.cumsum(begins)
        groups = int(frame["group"].iloc[-1])
        characters += int(frame["size"].sum())
        if characters > TOGETHER and begins.any():
            cut = int(np.flatnonzero(begins)[-1])
            yield from done([*held, frame.iloc[:cut]])
            frame = frame.iloc[cut:]
            held, characters = [], int(frame["size"].sum())
        held.append(frame)
    if held:
        yield from done(held)


def _groups(words: DataFrame) -> DataFrame:
    """Every word in the groups of its halves, as one of the shorter or of the longer words there."""
    roles = F.explode(
        F.array(*[F.struct((F.col("size") - less).cast("int").alias("length"), F.lit(back).alias("backward")) for less in (0, 1) for back in (False, True)])
    )
    keyed = words.withColumn("size", F.length("word")).where("size > 0").select("*", roles.alias("r")).select("word", "n", "size", "r.*")
    half = F.floor(F.col("length") / 2).cast("int")
    affix = F.when(F.col("backward"), F.right("word", F.col("length") - half)).otherwise(F.left("word", half))
    keyed = keyed.where("length > 0").withColumn("half", affix)
    key = ["length", "backward", "half"]
    # Large groups are few: one row for every BLOCK words at the most.
    large = keyed.groupBy(key).count().where(F.col("count") > BLOCK).select(*key, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    dealt = keyed.join(large, key, "left").withColumn("mine", F.when(F.isnull("blocks"), 0).otherwise(F.pmod(F.xxhash64("word"), "blocks")).cast("int"))
    others = F.sequence(F.lit(0), F.coalesce(F.col("blocks") - 1, F.lit(0)))
    return dealt.withColumn("x", F.explode(others)).select(
        "word", "n", "size", *key, F.least("mine", "x").alias("block"), F.greatest("mine", "x").alias("other"), "mine"
    )


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of forms from each word ends.

    ``forms`` has ``word`` and ``form``, for words that have one.  Every step doubles the part of
    each chain that is followed.
    """
    at = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        on = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        at = materialize(at.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "forms")
        if at.where("moved").isEmpty():
            return at.select("word", "root")
        at = at.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words with their number of near words, the form each is a variant of, and the root of its forms.

    ``words`` has a row with ``word`` for every occurrence; other columns play no part, nor do null
    words, words under ``min_length`` code points and words that occur less than ``min_count``
    times.  Two words are near if they differ by one inserted, deleted or replaced code point.  The
    form of a word is its near word with the most occurrences, the smallest among equals, if that
    has at least twice as many.  The root is where following forms ends: the word itself if it has
    none.  Returns ``word, form, root, n, n_near, form_n``.
    """
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = materialize(counted.where(F.col("n") >= min_count), "words")
    groups = _groups(counted)
    found = groups.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInPandas(
        _near_words, "word string, n_near long, near string, near_n long"
    )
    # Every word once with its own count, and once for each group in which it has near words.
    own = counted.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    near = own.unionByName(found.withColumn("n", F.lit(None).cast("long")))
    best = F.min(F.when(F.isnotnull("near"), F.struct((-F.col("near_n")).alias("minus_n"), "near"))).alias("best")
    summed = near.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best)
    has_form = -F.col("best.minus_n") >= 2 * F.col("n")
    formed = materialize(
        summed.select("word", "n", "n_near", F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.minus_n")).alias("form_n")),
        "variants",
    )
    ends = roots(formed.where("form is not null"))
    return formed.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
