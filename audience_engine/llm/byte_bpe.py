"""Byte-level BPE encoding and decoding by tree reduction.

Texts with their ids form a monoid. A long text is halved until its parts are short,
the parts are encoded, and neighbours are joined on the way up. A join encodes a window
around the seam again. The window grows until both its ends lie where white space
follows other text: a split match always begins there, whatever surrounds it, so no id
outside the window can change. Decoding concatenates bytes up the same tree.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.executor import ship_by_value
from audience_engine.llm.common import read_table

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARS = 1024
FIRST_WINDOW = 64
SEAM = re.compile(r"(?<=\S)[ \t\r\n]")


def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _ids(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    return encoding.encode_to_numpy(text, disallowed_special=())


def _last_seam(text: str, start: int, end: int) -> int:
    """The last place in the range where a match surely begins, or ``start``."""
    size = FIRST_WINDOW
    while end - size > start:
        found = [m.start() for m in SEAM.finditer(text, end - size, end)]
        if found:
            return found[-1]
        size *= 2
    return max((m.start() for m in SEAM.finditer(text, start + 1, end)), default=start)


def encode(text: str, encoding: tiktoken.Encoding, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids of ``text[start:end]``, the same as those of encoding it at once."""
    end = len(text) if end is None else end
    if end - start <= LEAF_CHARS:
        return _ids(text[start:end], encoding)
    middle = (start + end) // 2
    left, right = encode(text, encoding, start, middle), encode(text, encoding, middle, end)
    a = _last_seam(text, start, middle)
    seam = SEAM.search(text, middle + 1, end)
    b = seam.start() if seam else end
    kept_left = len(left) - len(_ids(text[a:middle], encoding))
    dropped_right = len(_ids(text[middle:b], encoding))
    return np.concatenate([left[:kept_left], _ids(text[a:b], encoding), right[dropped_right:]])


def decode(ids: np.ndarray, encoding: tiktoken.Encoding) -> bytes:
    """The bytes of ``ids``, concatenated up a tree of halves."""
    if len(ids) <= LEAF_CHARS:
        return encoding.decode_bytes(ids.tolist())
    middle = len(ids) // 2
    return decode(ids[:middle], encoding) + decode(ids[middle:], encoding)


def encode_documents(docs: DataFrame, ranks: str, into: str = "ids") -> DataFrame:
    """``docs`` with a binary column ``into``: the ids of text, little-endian unsigned 32-bit.

    ``ranks`` is the rank file, at the same path on every executor. Null texts are encoded
    like empty ones, to no ids. A column already named ``into`` is replaced. Repeated rows are
    returned as often as they occur.
    """
    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(ranks)
        for texts in batches:
            yield pa.array(
                [encode(t.as_py() or "", encoding).astype("<u4").tobytes() for t in texts], pa.binary()
            )

    return docs.withColumn(into, ids(F.col("text")))


def decode_documents(docs: DataFrame, ranks: str, into: str = "bytes") -> DataFrame:
    """``docs`` with a binary column ``into``: the bytes that its column ids stand for."""
    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(ranks)
        for column in batches:
            yield pa.array(
                [decode(np.frombuffer(i.as_py() or b"", "<u4"), encoding) for i in column], pa.binary()
            )

    return docs.withColumn(into, decoded(F.col("ids")))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    done = decode_documents(encode_documents(docs, ranks).drop("text"), ranks)
    return done.select(
        "doc_id",
        F.floor(F.length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


ship_by_value(__name__)
