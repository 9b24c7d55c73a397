"""Near-duplicate texts by an n-gram Jaccard join with adaptive prefixes.

A text is the set of its five-word shingles. Shingles have one global order, rare ones
first, and two sets of the least similarity share one in short prefixes of that order. A
longer prefix must share more. Each text takes the length with the lowest estimated cost
of its candidates, and a pair is compared only if it shares as many prefix shingles as the
shorter of its two prefixes asks for, and if short sketches of the sets leave it possible.

Large groups of near copies are never expanded into all pairs. First every text is compared
with one centre for each shingle, and the links found form components. Then only pairs
between different components are looked for, which finds every component exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine.functions.executor import ship_by_value
from audience_engine.llm.common import only_possible, read_table, send_short_batches, stored
from audience_engine.llm.graphs import components

WORDS = 5
LEAST_PERCENT = 80

#: The longest extension of a prefix, in shared shingles asked for.
MOST_MATCHES = 4
#: Shingles that are counted together for signs of being frequent.
COUNTED_AT_ONCE = 300_000
#: The most frequent shingles whose counts are sent to every task. The others count as rare,
#: which costs time where it is wrong but loses nothing.
MOST_FREQUENT = 500_000
#: Counts from this on are not told apart when the most frequent shingles are chosen.
MOST_COUNTED = 100_000
#: A shingle in at most this many prefixes has their sets compared at once.
FEW_SETS = 200
#: Values in a batch of prefix rows.
BATCH_ROWS = 50_000

FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
    np.uint64,
)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles. Fewer than five words are one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(WORDS, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - size + 1
    mixed = np.full(count, size, np.uint64)
    for i in range(size):
        mixed += hashes[i : i + count] * FACTORS[i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= FACTORS[0]
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(found: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64))


def parity(found: np.ndarray) -> bytes:
    """A bit for each part of the hash space: whether it holds an odd number of the shingles.

    Sets differ in at least as many shingles as their bits differ.
    """
    bits = max(64, 1 << (len(found) - 1).bit_length()) if len(found) else 64
    counts = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def least_difference(left: bytes, right: bytes) -> int:
    """How many shingles two sets differ in at least, by their parities."""
    if len(left) < len(right):
        left, right = right, left
    while len(left) > len(right):  # parities of twice the bits fold into those of half
        parts = np.frombuffer(left, np.uint8).reshape(2, -1)
        left = (parts[0] ^ parts[1]).tobytes()
    return (int.from_bytes(left) ^ int.from_bytes(right)).bit_count()


def _described(docs: DataFrame) -> DataFrame:
    """Signature, size and parity of every document's set, and counts of shingles that repeat.

    A shingle in more documents than there are counted parts repeats in one of them, so
    everything frequent is found.
    """
    columns = ["doc_id", "key", "signature", "n_shingles", "parity", "shingle", "found"]
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, key long, signature long, n_shingles long, parity binary, shingle long, found long"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        parts: list[np.ndarray] = []
        waiting = 0

        def repeated(kind: pa.DataType) -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(parts), return_counts=True)
            values, counts = values[counts > 1].view(np.int64), counts[counts > 1]
            empty = [pa.nulls(len(values), t) for t in (kind, *[pa.int64()] * 3, pa.binary())]
            return pa.RecordBatch.from_arrays([*empty, pa.array(values), pa.array(counts)], columns)

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            signatures, sizes, parities = [], [], []
            for text in batch.column(2):
                found = shingles(text.as_py())
                signatures.append(signature(found))
                sizes.append(len(found))
                parities.append(parity(found))
                if len(found) and signatures[-1] not in seen:
                    seen.add(signatures[-1])
                    parts.append(found)
                    waiting += len(found)
                if waiting > COUNTED_AT_ONCE:
                    yield repeated(kind)
                    parts, waiting, seen = [], 0, set()
            none = pa.nulls(len(sizes), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(signatures, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(parities, pa.binary()), none, none],
                columns,
            )
        if parts:
            yield repeated(kind)

    return docs.select("doc_id", "key", "text").mapInArrow(describe, schema)


def _frequent(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, with their counts."""
    counts = stored(
        described.where(F.col("shingle").isNotNull()).groupBy("shingle").agg(F.sum("found").alias("found")),
        "shingle-counts",
    )
    # Counts of one size are few next to the shingles that have them.
    sizes = counts.groupBy(F.least("found", F.lit(MOST_COUNTED)).alias("found")).count()
    least, total = 2, 0
    for row in sizes.orderBy(F.desc("found")).collect():
        total += row["count"]
        if total > MOST_FREQUENT:
            least = row["found"] + 1
            break
    if least > MOST_COUNTED:  # too many of the largest counts alone
        counts = counts.where(F.col("found") >= MOST_COUNTED).orderBy(F.desc("found"), "shingle").limit(MOST_FREQUENT)
        least = MOST_COUNTED
    rows = counts.where(F.col("found") >= least).toArrow()
    values = rows.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(values)
    return values[order], rows.column("found").to_numpy()[order]


def prefix(found: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """A set's prefix in the global order, which of it is frequent, and the matches it asks for.

    Asking for one more match adds one shingle. The texts that share at least m of a
    prefix's shingles are at most the sum of their counts divided by m, so that is the
    estimate of the candidates.
    """
    at = np.minimum(np.searchsorted(frequent, found), max(0, len(frequent) - 1))
    weight = np.where(frequent[at] == found, counts[at], 0) if len(frequent) else np.zeros(len(found), np.int64)
    order = np.argsort(weight, kind="stable")
    least = -(-LEAST_PERCENT * len(found) // 100)
    length, matches = len(found) - least + 1, 1
    total = weight[order[:length]].sum()
    best = total
    for m in range(2, min(MOST_MATCHES, least) + 1):
        total += weight[order[len(found) - least + m - 1]]
        if total / m < best * 0.9:
            best, length, matches = total / m, len(found) - least + m, m
    chosen = order[:length]
    return found[chosen], weight[chosen] > 0, matches


PREFIX_ROW = "shingle long, signature long, size int, place int, matches int, frequent boolean"
PREFIX_NAMES = ["shingle", "signature", "size", "place", "matches", "frequent"]


def _prefixes(docs: DataFrame, frequent: np.ndarray, counts: np.ndarray) -> DataFrame:
    """A row for every prefix shingle of every different set that a task reads."""
    sc = docs.sparkSession.sparkContext
    table = sc.broadcast((frequent, counts))  # bounded by MOST_FREQUENT

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        parts: list[list[np.ndarray]] = []
        waiting = 0

        def joined() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], PREFIX_NAMES)

        for batch in batches:
            for text in batch.column(0):
                found = shingles(text.as_py())
                own = signature(found)
                if not len(found) or own in seen:
                    continue
                seen.add(own)
                values, often, matches = prefix(found, *table.value)
                n = len(values)
                parts.append([
                    values.view(np.int64), np.full(n, own), np.full(n, len(found), np.int32),
                    np.arange(n, dtype=np.int32), np.full(n, matches, np.int32), often,
                ])
                waiting += n
                if waiting > BATCH_ROWS:
                    yield joined()
                    parts, waiting = [], 0
        if parts:
            yield joined()

    return docs.select("text").mapInArrow(rows_of, PREFIX_ROW)


def _shared(prefixes: DataFrame) -> DataFrame:
    """The prefix rows whose shingle is in another set's prefix too, each once.

    Frequent shingles are known to be shared, so their rows are spread over all tasks. The
    others come together by shingle.
    """
    route = F.when(F.col("frequent"), F.xxhash64("shingle", "signature")).otherwise(F.col("shingle"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            value = table.column("shingle").to_numpy()
            last = int(np.searchsorted(value, value[-1]))
            rest = table.slice(last)
            yield from repeated(table.slice(0, last))
        if rest is not None:
            yield from repeated(rest)

    def repeated(table: pa.Table) -> list[pa.RecordBatch]:
        if not table.num_rows:
            return []
        value, own = table.column("shingle").to_numpy(), table.column("signature").to_numpy()
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (own[1:] != own[:-1])
        table, value = table.filter(pa.array(new)), value[new]
        same = value[1:] == value[:-1]
        often = table.column("frequent").to_numpy()
        kept = often | np.append(same, False) | np.insert(same, 0, False)
        return table.filter(pa.array(kept)).combine_chunks().to_batches()

    return (
        prefixes.repartition(route).sortWithinPartitions("shingle", "signature").mapInArrow(keep, PREFIX_ROW)
    )


def _sizes_fit() -> Column:
    return 100 * F.least("a.size", "b.size") >= LEAST_PERCENT * F.greatest("a.size", "b.size")


def _needed() -> Column:
    """How many shingles two sets must share to be similar."""
    return F.ceil((F.col("a.size") + F.col("b.size")) * LEAST_PERCENT / (100 + LEAST_PERCENT))


def _centre_pairs(shared: DataFrame) -> DataFrame:
    """Each set with the centres of its prefix shingles: the sets with the fewest rarer ones.

    Pairs whose first shared shingle comes too late in either set are left out; if they are
    similar, they meet again among the crossing pairs.
    """
    order = F.struct((F.col("place") / F.col("size")).alias("share"), "signature", "size", "place")
    centres = stored(
        shared.groupBy("shingle").agg(F.min(order).alias("c")).select("shingle", "c.*"), "shingle-centres"
    )
    rest = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    return (
        shared.alias("a").join(centres.alias("b"), "shingle")
        .where((F.col("a.signature") != F.col("b.signature")) & _sizes_fit() & (rest >= _needed()))
        .select(F.col("a.signature").alias("a"), F.col("b.signature").alias("b")).distinct()
    )


def _crossing_pairs(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """All candidates from different components.

    A similar pair shares as many shingles as the shorter prefix asks for, all of them
    before the places where too little of either set is left. Many sets have a frequent shingle
    at the same place. For such shingles, places are compared before sets are.
    """
    grouped = stored(
        shared.join(groups.withColumnRenamed("node", "signature"), "signature", "left")
        .withColumn("component", F.coalesce("component", "signature")),
        "grouped-prefixes",
    )
    mixed = stored(
        grouped.groupBy("shingle")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("sets"))
        .where("low < high").select("shingle", (F.col("sets") > FEW_SETS).alias("many")),
        "mixed-shingles",
    )
    rows = stored(grouped.join(mixed, "shingle"), "crossing-prefixes")
    few, many = rows.where(~F.col("many")), rows.where("many")
    matches = F.least("a.matches", "b.matches")
    rest = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    reachable = _sizes_fit() & (rest + matches > _needed())
    place = ["size", "place", "matches"]
    places = many.select("shingle", *place).distinct()
    possible = places.alias("a").join(places.alias("b"), "shingle").where(reachable).select(
        "shingle", *[F.col(f"a.{c}") for c in place], F.struct(*[f"b.{c}" for c in place]).alias("other"),
        matches.alias("asked"),
    )
    left = many.join(possible, ["shingle", *place])
    right = many.withColumn("other", F.struct(*place))
    different = (F.col("a.signature") < F.col("b.signature")) & (F.col("a.component") != F.col("b.component"))
    pair = [F.col("a.signature").alias("a"), F.col("b.signature").alias("b")]
    return (
        few.alias("a").join(few.alias("b"), "shingle").where(different & reachable).select(*pair, matches.alias("asked"))
        .union(left.alias("a").join(right.alias("b"), ["shingle", "other"]).where(different).select(*pair, "asked"))
        .groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("asked").alias("least"))
        .where("shared >= least").select("a", "b")
    )


def _different_sets(described: DataFrame) -> DataFrame:
    """Size, parity and the key of a document of every set that is not empty."""
    return described.where("n_shingles > 0").groupBy("signature").agg(
        F.min("key").alias("key"), F.min("n_shingles").alias("size"), F.min("parity").alias("parity")
    )


@F.arrow_udf(T.BooleanType())
def _may_be_similar(left: pa.Array, right: pa.Array, shingles_allowed: pa.Array) -> pa.Array:
    rows = zip(left, right, shingles_allowed, strict=True)
    return pa.array([least_difference(a.as_py(), b.as_py()) <= n.as_py() for a, b, n in rows], pa.bool_())


def _promising(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` without those whose parities show that they differ too much."""
    side = lambda name: sets.select(F.col("signature").alias(name), F.struct("size", "parity").alias(f"of_{name}"))
    a, b = F.col("of_a"), F.col("of_b")
    total = a["size"] + b["size"]
    allowed = total - 2 * F.ceil(total * LEAST_PERCENT / (100 + LEAST_PERCENT))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(_may_be_similar(a["parity"], b["parity"], allowed)).select("a", "b")
    )


def _texts(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts of the sets in ``pairs``, one for each. Compressed texts are a third of their hashes."""
    wanted = pairs.select(F.col("a").alias("signature")).union(pairs.select("b")).distinct()
    keys = stored(sets.join(wanted, "signature").select("key", "signature"), "compared-documents")

    @F.arrow_udf("binary")
    def compressed(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        """Null for another text under the same key."""
        for texts, signatures in batches:
            packed = [
                zstandard.compress(t.as_py().encode("utf-8", "surrogatepass"))
                if signature(shingles(t.as_py())) == own.as_py() else None
                for t, own in zip(texts, signatures, strict=True)
            ]
            yield pa.array(packed, pa.binary())

    # A filter on a deterministic function would compress every text twice, in two Python workers.
    compressed = compressed.asNondeterministic()
    texts = only_possible(docs.select("key", "text"), keys, "key")
    return (
        texts.join(keys, "key").select("signature", compressed("text", "signature").alias("text"))
        .where(F.col("text").isNotNull())
    )


@F.arrow_udf(T.BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    unpack = lambda packed: shingles(zstandard.decompress(packed.as_py()).decode("utf-8", "surrogatepass"))
    out = []
    for a, b in zip(left, right, strict=True):
        a, b = unpack(a), unpack(b)
        both = np.concatenate([a, b])
        both.sort(kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        out.append(100 * common >= LEAST_PERCENT * (len(both) - common))
    return pa.array(out, pa.bool_())


def _links(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs that are similar enough, by their whole sets."""
    pairs = stored(_promising(sets, pairs), "promising-pairs")
    texts = stored(_texts(docs, sets, pairs), "compared-texts")
    with_b = pairs.join(texts.select(F.col("signature").alias("b"), F.col("text").alias("text_b")), "b")
    both = with_b.join(texts.select(F.col("signature").alias("a"), F.col("text").alias("text_a")), "a")
    return stored(both.where(_similar(F.col("text_a"), F.col("text_b"))).select("a", "b"), "similar-texts")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``docs`` has doc_id and text. Words are split at ASCII white space and A to Z count as
    lower case. Documents with equal sets are linked too. Null texts and texts without words
    have an empty set and are a component of their own. A component is named by its
    smallest doc_id. Documents without a doc_id link others, too. Repeated rows are returned as
    often as they occur.
    """
    own = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    docs = docs.select("doc_id", "text", own.alias("key"))
    described = stored(_described(docs), "described-texts")
    rows = described.where(F.col("n_shingles").isNotNull()).select("doc_id", "signature", "n_shingles")
    shared = stored(_shared(_prefixes(docs, *_frequent(described))), "shared-prefixes")
    pairs = stored(_centre_pairs(shared), "centre-pairs")
    sets = stored(_different_sets(described), "different-sets")
    links = _links(docs, sets, pairs)
    more = stored(_crossing_pairs(shared, components(links)), "crossing-pairs")
    if not more.isEmpty():
        links = links.union(_links(docs, sets, more))
    groups = components(links).withColumnRenamed("node", "signature")
    named = rows.where("n_shingles > 0").join(groups, "signature", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "signature").alias("component")
    )
    named = stored(named, "grouped-texts")
    first = stored(named.groupBy("component").agg(F.min("doc_id").alias("component_id")), "first-documents")
    single = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return named.join(first, "component").select("doc_id", "n_shingles", "component_id").union(single)


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without near duplicates: the smallest doc_id of each group stays.

    Documents without a doc_id stay, and so do all rows of a repeated doc_id if one of
    them stays.
    """
    send_short_batches(spark)
    stays = F.col("doc_id") == F.col("component_id")
    gone = near_duplicate_groups(docs).groupBy("doc_id").agg(F.bool_or(stays).alias("stays")).where("not stays")
    return docs.join(gone.select("doc_id"), "doc_id", "left_anti")


ship_by_value(__name__)
