"""Quality rules with a robust outlier test.

Every text is reduced to a few counts. Texts that are too short or mostly
repetition fail at once. The others are compared with their own language and
source, or with a wider pool where these have few documents: a
minimum-covariance-determinant (MCD) estimate describes the bulk of each pool, and a text whose statistics lie too far from it, by
Mahalanobis distance, is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine.functions.executor import ship_by_value
from audience_engine.llm.common import read_table, send_short_batches, stored

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

#: A language and source with fewer documents is compared with its whole language, and
#: a language with fewer documents with all documents.
LEAST_POOL = 200
#: The MCD is searched in random blocks of about this many documents, and the
#: blocks' chosen halves are pooled.
BLOCK_ROWS = 2000
#: Share of a block whose covariance determinant is minimised.
KEPT_SHARE = 0.75
RANDOM_STARTS = 8
#: Squared Mahalanobis distance beyond which a text is an outlier. It is far above
#: the chi-square quantiles, since the statistics of sound texts have long tails.
MOST_DISTANCE = 150.0

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Standard deviation added to each feature, below which differences do not count.
FLOORS = {"word_length": 0.05, "symbols": 0.1, "dup_lines": 0.15, "repeats": 0.15}
FEATURES = list(FLOORS)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.uint64)
    low = np.uint64(21)
    if len(numbers) < 1 << 21:
        windows = (ids[:-2] << low << low) | (ids[1:-1] << low) | ids[2:]
    else:
        pairs = np.unique(ids[:-1] * np.uint64(len(numbers)) + ids[1:], return_inverse=True)[1]
        windows = pairs[:-1].astype(np.uint64) * np.uint64(len(numbers)) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(words), bool)
    at = np.concatenate([order[1:][same], order[:-1][same]])
    for shift in range(3):
        twice[at + shift] = True
    return int(twice.sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The counts named in ``COUNTS``; words are split at ASCII white space only."""
    if not text:
        return 0, 0, 0, 0, 0
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    spaces = len(data) - len(data.translate(None, WHITE_SPACE))
    seen: set[bytes] = set()
    again = 0
    for line in data.split(b"\n"):
        if line in seen:
            again += 1
        elif line.strip(WHITE_SPACE):
            seen.add(line)
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), len(text) - spaces, symbols, again, repeated_words(words)


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def counts_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        rows = np.array([text_counts(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
        yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T], COUNTS)


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )


def _features() -> dict[str, Column]:
    """The counts as ratios, transformed so that their bulk is roughly symmetric."""
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.log1p(per_word("word_chars")),
        "symbols": F.log1p(10 * per_word("n_symbols")),
        "dup_lines": F.log1p(100 * per_word("n_dup_lines")),
        "repeats": F.sqrt(per_word("n_repeat_words")),
    }


def smallest_determinant(x: np.ndarray, share: float = KEPT_SHARE) -> np.ndarray:
    """Row numbers of the ``share`` of ``x`` whose covariance determinant is smallest.

    Concentration steps run from the rows nearest to the median and from random
    rows. Each step keeps the rows closest to the mean of the last choice, which
    never enlarges the determinant.
    """
    floors = np.diag([FLOORS[f] ** 2 for f in FEATURES])
    size = max(1, int(np.ceil(share * len(x))))
    centre = np.median(x, axis=0)
    spread = np.median(abs(x - centre), axis=0) + np.sqrt(np.diag(floors))
    random = np.random.default_rng(0)
    starts = [np.argsort((((x - centre) / spread) ** 2).sum(1), kind="stable")[:size]]
    starts += [random.choice(len(x), min(len(x), x.shape[1] + 1), False) for _ in range(RANDOM_STARTS)]
    best, least = starts[0], np.inf
    for chosen in starts:
        last = np.inf
        for _ in range(30):
            off = x - x[chosen].mean(0)
            cov = np.cov(x[chosen].T, bias=True) + floors
            distance = np.einsum("ij,jk,ik->i", off, np.linalg.inv(cov), off)
            chosen = np.argsort(distance, kind="stable")[:size]
            now = np.linalg.slogdet(np.cov(x[chosen].T, bias=True) + floors)[1]
            if now >= last - 1e-9:
                break
            last = now
        if last < least:
            best, least = chosen, last
    return best


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]


SUMS = ["n", *[f"s{i}" for i in range(len(FEATURES))], *[f"s{i}_{j}" for i, j in _pairs()]]


def _block_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Count, sums and sums of products of the block's chosen rows, with the pool's keys."""
    x = rows[FEATURES].to_numpy(float)
    x = x[smallest_determinant(x)]
    sums = [len(x), *x.sum(0), *[float(x[:, i] @ x[:, j]) for i, j in _pairs()]]
    keys = ["kind", "lang", "source"]
    return pd.DataFrame([[*rows.iloc[0][keys], *sums]], columns=[*keys, *SUMS])


@F.pandas_udf(T.StructType([T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("centre", "inverse")]))
def _shape(*sums: pd.Series) -> pd.DataFrame:
    """Centre and inverse covariance of each pool from its summed moments."""
    out = []
    p = len(FEATURES)
    for row in zip(*sums, strict=True):
        n, total = row[0], np.array(row[1 : p + 1]) / row[0]
        cov = np.diag([FLOORS[f] ** 2 for f in FEATURES])
        for (i, j), product in zip(_pairs(), row[p + 1 :], strict=True):
            value = product / n - total[i] * total[j]
            cov[i, j] += value
            if i != j:
                cov[j, i] += value
        out.append((total.tolist(), np.linalg.inv(cov).ravel().tolist()))
    return pd.DataFrame(out, columns=["centre", "inverse"])


def _pools(rows: DataFrame) -> DataFrame:
    """For every language and source, the pool it is ``judged_by`` and those it ``shapes``."""
    groups = rows.groupBy(F.col("lang").alias("pool_lang"), F.col("source").alias("group_source")).agg(
        F.count_if(~F.col("base_failed")).alias("count")
    )
    languages = groups.groupBy("pool_lang").agg(F.sum("count").alias("lang_count"), F.min("count").alias("least"))
    groups = stored(
        groups.alias("g").join(languages.alias("l"), _null_safe("g", "l", ["pool_lang"]))
        .select("g.*", "l.lang_count", "l.least"),
        "quality-groups",
    )
    pool = lambda kind, lang, source, size: F.struct(
        F.lit(kind).alias("kind"), lang.cast("string").alias("lang"), source.cast("string").alias("source"),
        size.cast("long").alias("size"),
    )
    none = F.lit(None)
    own = F.when(
        F.col("count") >= LEAST_POOL, pool("source", F.col("pool_lang"), F.col("group_source"), F.col("count"))
    )
    language = F.when(
        F.col("pool_lang").isNotNull() & (F.col("lang_count") >= LEAST_POOL) & (F.col("least") < LEAST_POOL),
        pool("language", F.col("pool_lang"), none, F.col("lang_count")),
    )
    total, needed = groups.agg(F.sum("count"), F.bool_or(own.isNull() & language.isNull())).first()
    everything = F.when(F.lit(bool(needed)), pool("all", none, none, F.lit(total)))
    return groups.select(
        "pool_lang", "group_source", F.coalesce(own, language, everything).alias("judged_by"),
        F.array_compact(F.array(own, language, everything)).alias("shapes"),
    )


def pool_shapes(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance for every language and source of ``rows``.

    ``rows`` has lang, source, the counts and base_failed. A language and source with too
    few documents has the shape of its whole language, and that of all documents if the
    language has too few as well or is null.
    """
    pools = stored(_pools(rows), "quality-pools")
    key = ["kind", "lang", "source"]
    sound = rows.where(~F.col("base_failed")).withColumn("row", F.monotonically_increasing_id())
    blocks = (
        sound.join(pools, _in_pool())
        .select("row", *[c.alias(name) for name, c in _features().items()], F.explode("shapes").alias("pool"))
        .select(
            *[f"pool.{k}" for k in key], *FEATURES,
            F.pmod(F.xxhash64("row"), F.ceil(F.col("pool.size") / BLOCK_ROWS)).alias("block"),
        )
    )
    types = "kind string, lang string, source string, " + ", ".join(f"{c} double" for c in SUMS)
    shapes = (
        blocks.groupBy(*key, "block").applyInPandas(_block_sums, types)
        .groupBy(*key).agg(*[F.sum(c).alias(c) for c in SUMS])
        .select(*key, _shape(*SUMS).alias("shape"))
    )
    judged_by = pools.select("pool_lang", "group_source", "judged_by.*")
    return stored(
        judged_by.alias("p").join(shapes.alias("s"), _null_safe("p", "s", key))
        .select("p.pool_lang", "p.group_source", "s.shape.*"),
        "quality-shapes",
    )


def judge(rows: DataFrame, shapes: DataFrame) -> DataFrame:
    """``rows`` with ``distance`` from their pool's centre and ``kept``.

    The distance is null only where no document at all passes the base rules.
    """
    off = [c - F.col("centre")[i] for i, c in enumerate(_features().values())]
    p = len(FEATURES)
    distance = sum(off[i] * off[j] * F.col("inverse")[i * p + j] for i in range(p) for j in range(p))
    return rows.join(shapes, _in_pool(), "left").select(
        *rows.columns,
        distance.alias("distance"),
        (~F.col("base_failed") & (distance <= MOST_DISTANCE)).alias("kept"),
    )


def count_texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of ``docs`` with its lang and source, the counts of its text and base_failed.

    Null and empty texts count nothing and fail. A null language or source is a value of
    its own. Repeated rows are counted and judged row by row.
    """
    counted = docs.select(*columns, "lang", "source", counts_of(F.col("text")).alias("counts"))
    kept = [c for c in counted.columns if c != "counts"]
    return counted.select(*kept, "counts.*").withColumn("base_failed", base_failed())


def _in_pool() -> Column:
    return F.col("lang").eqNullSafe(F.col("pool_lang")) & F.col("source").eqNullSafe(F.col("group_source"))


def _null_safe(left: str, right: str, names: list[str]) -> Column:
    found = F.lit(True)
    for name in names:
        found &= F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
    return found


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict of every document."""
    rows = stored(count_texts(read_table(spark, tables_dir, "documents"), "doc_id"), "quality-counts")
    return judge(rows, pool_shapes(rows)).select("doc_id", *COUNTS, "base_failed", "kept", "distance")


def sound_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the rules. They are counted again for this instead of being
    shuffled to meet their verdicts."""
    send_short_batches(spark)
    shapes = pool_shapes(stored(count_texts(docs), "quality-counts"))
    rows = count_texts(docs, F.struct(*docs.columns).alias("document"))
    return judge(rows, shapes).where("kept").select("document.*")


ship_by_value(__name__)
