"""Language identification by compression.

A text is compressed once per language, each time with a dictionary of that
language's raw text. The language whose dictionary leaves the fewest bytes is
the prediction. Where the runner-up comes too close, the text is rejected as
ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.executor import ship_by_value
from audience_engine.llm.common import held_out, learnable, read_table, send_short_batches

#: Raw text kept per language, in bytes.
DICTIONARY_BYTES = 64 * 1024
#: Documents drawn per language to fill its dictionary, and the characters used of each.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARS = 2000
#: Texts are compressed in blocks of this size, so that a long text is judged by
#: the dictionary and not by what it has itself shown before.
BLOCK_BYTES = 2048
LEVEL = 6
#: The runner-up must leave this share more bytes than the winner.
LEAST_MARGIN = 0.01

UNDETERMINED = "und"

RESULT = "lang string, score double, rejected boolean"


class Profile(NamedTuple):
    lang: str
    sample: bytes


def learn_profiles(docs: DataFrame) -> list[Profile]:
    """One dictionary per language of ``docs`` (``text``, ``lang``), most frequent first.

    The dictionaries come from a bounded sample: about ``SAMPLE_DOCUMENTS``
    documents per language, drawn by a hash of their text, so copies of a text
    count once. Rows without text or language teach nothing.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return []
    steps = 1 << 20
    share = F.create_map(*[
        F.lit(x) for lang, n in counts.items()
        for x in (lang, min(steps, steps * SAMPLE_DOCUMENTS // n + 1))
    ])
    drawn = F.xxhash64("text")
    rows = (
        known.where(F.pmod(drawn, F.lit(steps)) < share[F.col("lang")])
        .select("lang", drawn.alias("drawn"), F.substring("text", 1, SAMPLE_CHARS).alias("text"))
        .dropDuplicates(["lang", "drawn"])
        .collect()
    )
    texts: dict[str, dict[str, None]] = {lang: {} for lang in counts}
    for r in sorted(rows, key=lambda r: (r["drawn"], r["text"])):
        texts[r["lang"]][r["text"].lower()] = None
    return [
        Profile(lang, "\n".join(texts[lang]).encode("utf-8", "replace")[:DICTIONARY_BYTES])
        for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))
    ]


def _compressor(sample: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False
    )


def classify(text: str | None, compressors: list[tuple[str, zstandard.ZstdCompressor]]) -> dict:
    """The language that compresses ``text`` best; ties go to the more frequent language."""
    if not text or not compressors or not any(map(str.isalpha, text)):
        return {"lang": UNDETERMINED, "score": 0.0, "rejected": True}
    data = f" {text.lower()} ".encode("utf-8", "replace")
    sizes = [
        sum(len(c.compress(data[at : at + BLOCK_BYTES])) for at in range(0, len(data), BLOCK_BYTES))
        for _, c in compressors
    ]
    best = min(range(len(sizes)), key=sizes.__getitem__)
    second = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
    return {
        "lang": compressors[best][0],
        "score": 1 - sizes[best] / second,
        "rejected": second < sizes[best] * (1 + LEAST_MARGIN),
    }


def identify_languages(docs: DataFrame, profiles: list[Profile], into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into`` of lang, score and rejected.

    ``score`` is the share of bytes that the best dictionary saves over the
    runner-up. Null texts and texts without a letter are ``und``, score 0 and
    rejected, as is everything when there are no profiles. Every other text
    gets a language, also when the margin is too narrow and it is rejected.
    A column already named ``into`` is replaced; all others stay. Repeated rows are
    returned as often as they occur.
    """
    @F.arrow_udf(RESULT)
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [(p.lang, _compressor(p.sample)) for p in profiles]
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])
        for texts in batches:
            yield pa.array([classify(t.as_py(), compressors) for t in texts], kind)

    return docs.withColumn(into, language(F.col("text")))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    profiles = learn_profiles(docs.where(learnable(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.rejected").alias("rejected"),
    )


def confident_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose language is clear; the others are left out."""
    send_short_batches(spark)
    profiles = learn_profiles(docs.where(learnable(F.col("doc_id"))))
    verdict = "language of the text"
    return identify_languages(docs, profiles, verdict).where(~F.col(f"`{verdict}`.rejected")).drop(verdict)


ship_by_value(__name__)
