"""Near-duplicate texts: a similarity join on word shingles with an LSH forest.

Two texts are similar when the Jaccard similarity of their sets of five-word shingles is
``SIMILAR`` or more.

1. Exact copies (the same words in the same order) are folded into one text each.
2. Every text gets a MinHash signature.  A forest of prefix tries over it puts texts that
   agree on the first ``depth`` values of a tree into one bucket.
3. In every bucket, all texts are compared with one of them, its centre: the text that meets
   most others in its buckets, which is the one that the copies of a group were made from if
   it is there.  So a group of any size costs a few comparisons for each text.
4. Comparisons are exact, on the whole shingle sets.  Links form groups.  Texts that share a
   bucket but not a group are then compared one by one, so no link between groups is lost.
5. From the similarities found, the share of links that buckets of this depth can miss is
   estimated.  While it is too large, prefixes are shortened and the new buckets are searched.
6. Inside each finished group, every text is compared exactly with every other to count its
   links.  Large groups are cut into blocks, and each pair of blocks is compared on its own.
   Only counts leave a comparison, as a group can have as many links as pairs of texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.components import connected_components
from fleetlake.llm.worker import kept, slices
from fleetlake.session import materialize, shuffled

WORDS = 5
SIMILAR = 0.8
HASHES = 128
TREES = 32
#: Prefix length of the first search, and the shortest.
FIRST_DEPTH, LEAST_DEPTH = 6, 3
TARGET_RECALL = 0.999
#: Sketches of similar texts differ in 26 of 256 bits on average, and in more than this less often than
#: once in a hundred million pairs.
SKETCH_BITS = 58
#: Ids (8 bytes each) up to which a list of documents is sent to every executor.
SENT_IDS = 1_000_000
#: Shingles in a block of a group: blocks are no smaller than the first, and no larger than the second on average.
LEAST_BLOCK, LARGEST_BLOCK = 16_384, 1_048_576
#: A text counts as this many shingles at least, which bounds the texts of a block.
LEAST_WEIGHT = 512
#: Cells of the table of texts and shingles that is multiplied at once.
CELLS = 4_000_000

_RANDOM = np.random.default_rng(20)
_WORD_FACTORS = _RANDOM.integers(1, 2**63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _RANDOM.integers(1, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, HASHES, np.uint64)
#: The signature values that each tree looks at, in order.
_ORDERS = np.stack([_RANDOM.permutation(HASHES)[:FIRST_DEPTH] for _ in range(TREES)])
_REMEMBERED_WORDS = 200_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(29))


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > _REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: str) -> np.ndarray:
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Distinct hashes of each run of five words; none for fewer words."""
    count = len(words) - WORDS + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    return np.unique(_mixed(sum(words[i : i + count] * f for i, f in enumerate(_WORD_FACTORS))))


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 8192):
        part = shingles[start : start + 8192]
        np.minimum(least, (_FACTORS[:, None] * part + _SHIFTS[:, None]).min(axis=1), out=least)
    return (_mixed(least) >> np.uint64(48)).astype(np.uint16)


def _signed(text: Column | str) -> Column:
    """A digest of the words (null without any), the number of shingles and the signature (null without any)."""

    @F.arrow_udf("struct<digest: binary, size: int, signature: binary>")
    def sign(texts: pa.Array) -> pa.Array:
        hashes = kept("words", "", WordHashes)
        digests, sizes, signatures = [], [], []
        for run in slices(texts):
            for each in run:
                words = hashes.of(each)
                shingles = shingle_set(words)
                digests.append(xxhash.xxh128_digest(words.tobytes()) if len(words) else None)
                sizes.append(len(shingles))
                signatures.append(_signature(shingles).tobytes() if len(shingles) else None)
        return pa.StructArray.from_arrays(
            [pa.array(digests, pa.binary()), pa.array(sizes, pa.int32()), pa.array(signatures, pa.binary())],
            ["digest", "size", "signature"],
        )

    return sign(text)


def _shingles(text: Column | str) -> Column:
    """The shingle set of each text."""

    @F.arrow_udf("array<bigint>")
    def sets(texts: pa.Array) -> pa.Array:
        hashes = kept("words", "", WordHashes)
        found = [shingle_set(hashes.of(t)).view(np.int64) for run in slices(texts) for t in run]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))

    return sets(text)


def _bucket_keys(signature: Column | str, depth: int) -> Column:
    """For every tree, a hash of the first ``depth`` values it looks at."""

    @F.arrow_udf("array<bigint>")
    def keys(signatures: pa.Array) -> pa.Array:
        values = np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, HASHES).astype(np.uint64)
        found = np.broadcast_to(np.arange(1, TREES + 1, dtype=np.uint64), (len(values), TREES))
        for place in range(depth):
            found = _mixed(found * np.uint64(0x9E3779B97F4A7C15) + values[:, _ORDERS[:, place]])
        ends = np.arange(0, found.size + 1, TREES, dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.view(np.int64).ravel()))

    return keys(signature)


def _sketch(signature: Column | str) -> Column:
    """Two bits of every signature value, in four longs."""

    @F.arrow_udf("struct<s0: bigint, s1: bigint, s2: bigint, s3: bigint>")
    def bits(signatures: pa.Array) -> pa.Array:
        values = np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, HASHES)
        packed = np.packbits(np.concatenate([values & 1, values >> 1 & 1], axis=1).astype(np.uint8), axis=1).view(np.int64)
        return pa.StructArray.from_arrays([pa.array(c) for c in packed.T.copy()], ["s0", "s1", "s2", "s3"])

    return bits(signature)


def checked_broadcast(ids: DataFrame) -> DataFrame:
    """Send a written list of ids to every executor if it is short; otherwise let the join shuffle."""
    return F.broadcast(ids) if ids.count() <= SENT_IDS else shuffled(ids)


def _shingle_sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id`` and its shingle set ``s`` for a list of ids."""
    ids = materialize(ids.distinct(), "compared-ids")
    texts = docs.select("doc_id", "text").join(checked_broadcast(ids), "doc_id", "left_semi")
    return materialize(texts.select("doc_id", _shingles("text").alias("s")).dropDuplicates(["doc_id"]), "shingles")


def _similarity(a: str, b: str) -> Column:
    """Jaccard similarity of two sets."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def _similar_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of ids whose texts are similar, with their exact ``similarity``."""
    sets = _shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), docs)
    first = pairs.join(shuffled(sets.select(F.col("doc_id").alias("a"), F.col("s").alias("sa"))), "a")
    both = first.join(shuffled(sets.select(F.col("doc_id").alias("b"), F.col("s").alias("sb"))), "b")
    return both.select("a", "b", _similarity("sa", "sb").alias("similarity")).where(F.col("similarity") >= SIMILAR)


def _recall(links: DataFrame, depth: int) -> float:
    """Estimated share of all links found by buckets of this depth, from the chance each found one had."""
    chance = 1 - F.pow(1 - F.pow("similarity", F.lit(depth)), F.lit(TREES))
    found, every = links.agg(F.count("*"), F.sum(1 / chance)).first()
    return found / every if found else 1.0


def _ordered(a: Column, b: Column) -> tuple[Column, Column]:
    return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")


def _new_links(texts: DataFrame, docs: DataFrame, links: DataFrame | None, depth: int) -> DataFrame:
    """Links that buckets of one depth add to ``links``: those within a group only as far as they join it."""
    entries = texts.where("signature is not null").select(
        "doc_id", F.explode(_bucket_keys("signature", depth)).alias("key")
    )
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    entries = materialize(entries.join(shuffled(shared), "key"), "buckets")
    met = entries.groupBy("doc_id").agg(F.sum("n").alias("met"))
    centres = entries.join(shuffled(met), "doc_id").groupBy("key").agg(F.max(F.struct("met", "doc_id"))["doc_id"].alias("centre"))
    entries = materialize(entries.join(shuffled(centres), "key"), "centred-buckets")
    pairs = entries.where("doc_id != centre").select(*_ordered(F.col("doc_id"), F.col("centre"))).distinct()
    pairs = materialize(pairs if links is None else pairs.join(shuffled(links), ["a", "b"], "left_anti"), "pairs")
    found = materialize(_similar_pairs(pairs, docs), "similar")
    every = found if links is None else links.union(found)

    groups = connected_components(every)
    placed = (
        entries.where("n > 2")
        .join(shuffled(groups.withColumnRenamed("id", "doc_id")), "doc_id", "left")
        .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    )
    split = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    placed = materialize(placed.join(shuffled(split.select("key")), "key"), "open-buckets")
    sets = _shingle_sets(placed.select("doc_id"), docs)
    sketches = texts.where("signature is not null").select("doc_id", "size", _sketch("signature").alias("k"))
    placed = placed.join(shuffled(sketches.select("doc_id", "size", "k.*")), "doc_id").join(shuffled(sets), "doc_id")
    one, other = placed.alias("x"), placed.alias("y")
    apart = sum(F.bit_count(F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))) for i in range(4))
    # Texts around one common passage meet often and are rarely similar.  All tests are part of the
    # join, the cheap ones first, so that only links leave it.
    rest = one.join(
        shuffled(other),
        F.expr("x.key = y.key and x.doc_id < y.doc_id and x.component != y.component")
        & F.expr(f"least(x.size, y.size) >= {SIMILAR} * greatest(x.size, y.size)")
        & (apart <= SKETCH_BITS)
        & (_similarity("x.s", "y.s") >= SIMILAR),
    )
    rest = rest.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), _similarity("x.s", "y.s").alias("similarity"))
    return found.union(rest.distinct())


def common_shingles(sets: pa.ListArray) -> np.ndarray:
    """How many shingles each two of the sets share."""
    values = sets.flatten().to_numpy()
    owner = np.repeat(np.arange(len(sets)), np.diff(sets.offsets.to_numpy()))
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    several = times > 1
    used = several[column]
    owner, column = owner[used], (np.cumsum(several) - 1)[column[used]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, CELLS // max(1, len(sets)))
    for start in range(0, int(several.sum()), width):
        low, high = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), min(width, int(several.sum()) - start)), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        common += held @ held.T
    return common.astype(np.int64)


def _count_similar(block_pair: pa.Table) -> pa.Table:
    """For each text of one or two blocks, the similar ones in the other block, or in its own if there is one."""
    block_pair = block_pair.combine_chunks()
    sets = pa.concat_arrays(block_pair["s"].chunks)
    common = common_shingles(sets)
    sizes = np.diff(sets.offsets.to_numpy())
    similar = common / (sizes[:, None] + sizes - common) >= SIMILAR
    block = block_pair["block"].to_numpy()
    within = block_pair["within"][0].as_py()
    similar &= ~np.eye(len(block), dtype=bool) if within else block[:, None] != block
    return pa.table({"copy_of": block_pair["doc_id"], "n": pa.array(similar.sum(axis=1), pa.int64())})


def _link_counts(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """``copy_of`` and ``n_links`` for every text in ``groups`` (``id`` and ``component``), by comparing all in a group."""
    sizes = materialize(groups.groupBy("component").agg(F.count("*").alias("members")), "group-sizes")
    members = groups.join(checked_broadcast(sizes), "component")
    members = materialize(members.withColumnRenamed("id", "doc_id"), "members")
    larger = members.where("members > 2").select("doc_id", "component")
    larger = larger.join(shuffled(_shingle_sets(larger.select("doc_id"), docs)), "doc_id")
    weight = F.sum(F.greatest(F.size("s"), F.lit(LEAST_WEIGHT)))
    # Enough pairs of blocks to keep all tasks busy with one group, and more only where blocks would be too large.
    busy = math.ceil(math.sqrt(8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    blocks = F.ceil(F.least(F.col("weight") / LEAST_BLOCK, F.greatest(F.lit(busy), F.col("weight") / LARGEST_BLOCK)))
    cut = larger.groupBy("component").agg(weight.alias("weight")).select("component", blocks.alias("blocks"))
    cut = checked_broadcast(materialize(cut, "blocks"))
    placed = larger.join(cut, "component").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    # One column names the pair, so that rows are dealt by pairs of blocks and never by groups alone.
    pair = F.struct("component", F.least("block", "other"), F.greatest("block", "other")).alias("pair")
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        pair, (F.col("block") == F.col("other")).alias("within"), "block", "doc_id", "s"
    )
    kind = groups.schema["id"].dataType.simpleString()
    counts = paired.groupBy("pair").applyInArrow(_count_similar, f"copy_of {kind}, n bigint")
    two = members.where("members = 2").select(F.col("doc_id").alias("copy_of"), F.lit(1).cast("long").alias("n_links"))
    return counts.groupBy("copy_of").agg(F.sum("n").alias("n_links")).union(two)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the similar texts of ``docs`` (columns ``doc_id`` and ``text``).

    Returns a row for each row of ``docs``: ``doc_id``; ``copy_of``, the least id with exactly
    the same words; ``class_id``, the least id of the group that links hold together; and
    ``n_links``, the number of different texts that are similar to it.

    Texts with fewer than five words only match exact copies.  A null text, or one without
    words, is alone in its class.  Rows with a null id have null classes and no links.
    """
    signed = docs.select("doc_id", _signed("text").alias("s")).select("doc_id", "s.*")
    signed = materialize(signed, "signatures")
    texts = materialize(
        signed.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("signature").alias("signature")),
        "texts",
    )
    depth, links = FIRST_DEPTH, None
    while True:
        new = _new_links(texts, docs, links, depth)
        links = materialize(new if links is None else links.union(new), "all-links")
        if depth == LEAST_DEPTH or _recall(links, depth) >= TARGET_RECALL:
            break
        depth -= 1
    groups = connected_components(links)
    counts = _link_counts(groups, docs)
    groups = groups.withColumnRenamed("id", "copy_of")
    classes = texts.select("digest", F.col("doc_id").alias("copy_of"))
    classes = classes.join(shuffled(counts), "copy_of", "left").join(shuffled(groups), "copy_of", "left")
    own = F.col("doc_id")
    return signed.select("doc_id", "digest").join(shuffled(classes), "digest", "left").select(
        "doc_id",
        F.when(own.isNotNull(), F.coalesce("copy_of", own)).alias("copy_of"),
        F.when(own.isNotNull(), F.coalesce("component", "copy_of", own)).alias("class_id"),
        F.when(own.isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
    )
