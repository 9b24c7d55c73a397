"""Packing of tokenised documents into training windows by number partitioning.

Documents longer than a window are cut into full windows and a rest. The rests are
spread over near-equal windows by Karmarkar-Karp multiway differencing: partial
partitions are merged largest difference first, the fullest windows of one with the
emptiest of the other. If a window exceeds the capacity, the rests are spread again
over more windows.

Each task packs the documents it reads in blocks, so nothing is shuffled and a block
bounds the memory used.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from audience_engine.functions.executor import ship_by_value
from audience_engine.llm.common import read_table, send_short_batches

CAPACITY = 2048
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"

#: A block is packed when it holds this many rests or tokens. Differencing takes time in
#: proportion to the square of a block, and larger blocks hardly save padding.
BLOCK_RESTS = 1000
BLOCK_TOKENS = 4_000_000
#: One rest in so many is cut into short pieces that even out the windows.
FILLER_EVERY = 2
FILLER_TOKENS = 256

#: A word with punctuation that the tokenizer always separates from the letters before it.
WORD = re.compile(r"([^\W\d_]+)([!#$%&()*+,\-./:;=?@\[\]^_`{}~\"]*)")

#: Control characters that Python takes for white space and the tokenizer for symbols.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: A space in the byte-level form of a text.
SPACE = "\u0120"

PIECE = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordIds:
    """The ids of white-space separated words, as little-endian unsigned 32-bit bytes.

    The tokenizer drops white space and never joins tokens across it, so a text's ids
    are those of its words in order. Words met before are looked up.
    """

    def __init__(self, path: str):
        self.known: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _of(self, word: str) -> bytes:
        if word not in self.known:
            self.known[word] = self._ids(word).tobytes()
        return self.known[word]

    def _learn(self, words: set[str]) -> None:
        """Encode new words together, apart from the punctuation behind them."""
        split = {}
        for word in words:
            parts = WORD.fullmatch(word)
            if parts and parts[1].isalpha():
                split[word] = (parts[1].lower() if word.isascii() else parts[1], parts[2])
            else:
                self._of(word)
        self._learn_stems(list({stem for stem, _ in split.values()}.difference(self.known)))
        for word, (stem, tail) in split.items():
            self.known[word] = self._of(stem) + self._of(tail) if tail else self._of(stem)

    def _learn_stems(self, stems: list[str]) -> None:
        """Encode words of letters alone by the model itself.

        The tokenizer never splits them, so only their form has to be prepared. A word whose
        normal form is not letters alone is left to the whole tokenizer.
        """
        if not stems:
            return
        normal = self.tokenizer.normalizer.normalize_str(" ".join(stems))
        forms = self.byte_level.pre_tokenize_str(normal)[0][0].split(SPACE)
        ids, known, ends = [], [], []
        for stem, plain, form in zip(stems, normal.split(" "), forms, strict=True):
            if plain.isalpha():
                ids += [token.id for token in self.model.tokenize(form)]
                known.append(stem)
                ends.append(4 * len(ids))
        data = np.array(ids, "<u4").tobytes()
        for stem, start, end in zip(known, [0, *ends], ends, strict=False):
            self.known[stem] = data[start:end]

    def encode(self, text: str | None) -> bytes:
        if text and SEPARATORS.search(text):
            return self._ids(text).tobytes()
        words = (text or "").split()
        if len(self.known) > 1_000_000:
            self.known.clear()
        if new := set(words).difference(self.known):
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


def difference(sizes: list[int], windows: int) -> tuple[int, np.ndarray]:
    """Spread ``sizes`` over ``windows`` by multiway differencing.

    Returns the largest window's size and each item's window number.
    """
    parent = np.arange(len(sizes))
    # A partial partition: sums of its windows in use, largest first, and an item of each.
    heap = [(-s, i, np.array([s]), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    for number in range(len(sizes), 2 * len(sizes) - 1):
        _, _, left, left_items = heapq.heappop(heap)
        _, _, right, right_items = heapq.heappop(heap)
        # Window i of the left meets window (windows - 1 - i) of the right.
        alone_left = min(len(left), windows - len(right))
        alone_right = min(len(right), windows - len(left))
        parent[right_items[alone_right:][::-1]] = left_items[alone_left:]
        sums = np.concatenate([left[:alone_left], left[alone_left:] + right[alone_right:][::-1], right[:alone_right]])
        items = np.concatenate([left_items, right_items[:alone_right]])
        order = np.argsort(-sums, kind="stable")
        sums, items = sums[order], items[order]
        least = sums[-1] if len(sums) == windows else 0
        heapq.heappush(heap, (int(least - sums[0]), number, sums, items))
    sums, items = heap[0][2:]
    while (parent != parent[parent]).any():
        parent = parent[parent]
    place = np.zeros(len(sizes), np.int64)
    place[items] = np.arange(len(items))
    return int(sums[0]), place[parent]


def near_equal_windows(sizes: list[int], capacity: int) -> np.ndarray:
    """Window numbers of ``sizes``, over as few near-equal windows as differencing can fill."""
    if not sizes:
        return np.zeros(0, np.int64)
    windows = -(-sum(sizes) // capacity)
    while True:
        largest, place = difference(sizes, windows)
        if largest <= capacity:
            return place
        windows += max(1, windows * (largest - capacity) // (4 * capacity))


class _Block:
    """Pieces waiting to be packed, as lists of columns."""

    def __init__(self) -> None:
        self.full: list[tuple] = []
        self.rests: list[tuple] = []
        self.tokens = 0

    def add(self, doc_id, ids: bytes, filler: bool) -> None:
        total = len(ids) // 4
        self.tokens += total
        whole = total - total % CAPACITY
        for start in range(0, whole, CAPACITY):
            self.full.append((doc_id, start, CAPACITY, total, ids[4 * start : 4 * (start + CAPACITY)]))
        step = FILLER_TOKENS if filler else CAPACITY
        for start in range(whole, total, step):
            length = min(step, total - start)
            self.rests.append((doc_id, start, length, total, ids[4 * start : 4 * (start + length)]))

    def packed(self, first: int) -> tuple[int, list[tuple]]:
        """The next free sequence number, and the pieces with sequence and offset."""
        place = near_equal_windows([r[2] for r in self.rests], CAPACITY)
        offsets = np.zeros(len(place), np.int64)
        used: dict[int, int] = {}
        for i, window in enumerate(place.tolist()):
            offsets[i] = used.get(window, 0)
            used[window] = int(offsets[i]) + self.rests[i][2]
        rows = [(*r[:4], first + i, 0, r[4]) for i, r in enumerate(self.full)]
        first += len(self.full)
        rows += [
            (*r[:4], first + w, o, r[4])
            for r, w, o in zip(self.rests, place.tolist(), offsets.tolist(), strict=True)
        ]
        return first + len(used), rows


def pack(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces of every document with their window and place in it.

    ``docs`` has doc_id and text; ``tokenizer`` is the vocabulary file, at the same path
    on every executor. A document's ids end with ``END_OF_DOCUMENT``, so null and empty
    texts still give one piece. Repeated rows are packed row by row. Windows are numbered
    apart for each task. ``ids`` holds little-endian unsigned 32-bit ids.
    """
    kind = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", kind), *T._parse_datatype_string(PIECE).fields])
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def batches(docs_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer)
        number = TaskContext.get().partitionId() << 40
        block, read, ids_kind = _Block(), 0, None

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal block, number
            number, rows = block.packed(number)
            block = _Block()
            for at in range(0, len(rows), 1000):
                columns = list(zip(*rows[at : at + 1000], strict=True))
                kinds = [ids_kind, *[pa.int64()] * 5, pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], schema.names
                )

        for batch in docs_in:
            ids_kind = batch.column(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                block.add(doc_id.as_py(), words.encode(text.as_py()) + end, read % FILLER_EVERY == 0)
                read += 1
                if len(block.rests) >= BLOCK_RESTS or block.tokens >= BLOCK_TOKENS:
                    yield from flush()
        if block.tokens:
            yield from flush()

    return docs.select("doc_id", "text").mapInArrow(batches, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces, with a checksum of the ids in each."""
    return _digests(pack(read_table(spark, tables_dir, "documents"), default_tokenizer()))


def packed_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of ``docs`` with a checksum of their ids, as the last step of a corpus."""
    send_short_batches(spark)
    return _digests(pack(docs, default_tokenizer()))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _digests(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


ship_by_value(__name__)
