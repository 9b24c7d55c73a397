"""Personal data in texts, found by patterns and completed by a skip-chain random field.

Strict patterns find email addresses, IP addresses, card numbers and phone numbers. The same
person's data often stand in a text again in another form: a phone number without its plus, an
address with "(at)", a card number with dots. Loose patterns find such mentions, and a conditional
random field labels them. Each mention is linked to the next one in the text, and to distant ones
that hold the same or nearly the same data. Loopy message passing carries the labels of the strict
finds along these links.

The field is trained here, by pseudo-likelihood, without labelled data: strict finds are written in
other forms and linked to where they came from. Numbers of the same form without a link serve as
examples of other text.
"""

from __future__ import annotations

import random
import re
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.executor import ship_by_value
from audience_engine.llm.common import read_table

KINDS = ["email", "ip", "card", "phone"]
LABELS = len(KINDS) + 1  # label 0 is other text

#: Texts that train the field, and how much of each is read. Inference reads whole texts.
TRAINING_TEXTS = 2000
TRAINING_CHARS = 20_000
#: The least probability of a kind for a mention to be returned.
LEAST_PROBABILITY = 0.8
#: Mentions at most this many characters apart are neighbours.
NEIGHBOUR_CHARS = 200
PASSES = 10

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

LOOSE_AT = re.compile(r" ?[(\[](?:at|AT)[)\]] ?| (?:at|AT) |@")
LOOSE_DOT = r"(?:\.| ?[(\[](?:dot|DOT)[)\]] ?| (?:dot|DOT) )"
LOOSE_DOMAIN = re.compile(rf"[A-Za-z0-9-]+(?:{LOOSE_DOT}[A-Za-z0-9-]+)+")
LOOSE_NUMBER = re.compile(r"(?<![A-Za-z0-9])[+(]?[0-9](?:[ ().\[\]/-]{0,3}[0-9]){6,18}(?![A-Za-z0-9])")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _addresses(text: str, at: re.Pattern, domain: re.Pattern, start: int = 0, end: int | None = None) -> list[Span]:
    """Addresses from left to right. The part before the sign is as long as it can be."""
    end = len(text) if end is None else end
    found = []
    for sign in at.finditer(text, start, end):
        left = sign.start()
        while left > start and text[left - 1] in LOCAL:
            left -= 1
        after = domain.match(text, sign.end(), end)
        if left < sign.start() and after and sign.start() >= start:
            found.append(Span("email", left, after.end()))
            start = after.end()
    return found


def strict_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and then by place."""
    found = _addresses(text, re.compile("@"), DOMAIN) if "@" in text else []
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.group().split(".")):
            found.append(Span("ip", *m.span()))
    for m in CARD.finditer(text):
        if 13 <= len(number := digits(m.group())) <= 19 and passes_luhn(number):
            found.append(Span("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(digits(m.group())) <= 15:
            found.append(Span("phone", *m.span()))
    return found


def loose_mentions(text: str, known: list[Span]) -> list[Span]:
    """Mentions outside the known spans that may be personal data, without a kind."""
    gaps, at = [], 0
    for _, start, end in sorted(known, key=lambda s: s.start):
        gaps.append((at, start))
        at = max(at, end)
    found = []
    for start, end in [*gaps, (at, len(text))]:
        if start < end:
            found += [Span("", a, b) for _, a, b in _addresses(text, LOOSE_AT, LOOSE_DOMAIN, start, end)]
            found += [Span("", *m.span()) for m in LOOSE_NUMBER.finditer(text, start, end)]
    kept, at = [], 0
    for span in sorted(found, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            kept.append(span)
            at = span.end
    return kept


def identity(mention: str) -> tuple[str, str]:
    """What a mention stands for: all of it, and the part that other forms of it share."""
    if re.search("[A-Za-z@]", mention):
        plain = re.sub(r"[(\[ ]*\bdot\b[)\] ]*", ".", re.sub(r"[(\[ ]*\bat\b[)\] ]*", "@", mention.lower()))
        return plain, plain
    number = digits(mention)
    return number, number[-7:]


WORDS = 16
FEATURES = 14 + WORDS


def features(mention: str, before: str) -> np.ndarray:
    """The form of a mention, and the word before it."""
    out = np.zeros(FEATURES)
    number = digits(mention)
    out[0] = 1
    out[1] = bool(re.search("[A-Za-z@]", mention))
    out[2:6] = [mark in mention for mark in "+(-."]
    out[6] = " " in mention
    out[7] = mention.count(".") == 3
    out[8] = passes_luhn(number)
    out[9 + np.searchsorted([8, 11, 13, 16], len(number))] = 1
    if word := before.split()[-1:]:
        out[14 + zlib.crc32(word[0].lower().encode("utf-8", "surrogatepass")) % WORDS] = 1
    return out


class Field(NamedTuple):
    """Weights for the form of a mention, its neighbours' labels, and links to equal and similar ones."""

    form: np.ndarray
    neighbour: np.ndarray
    equal: float
    similar: float

    def edge(self, kind: int) -> np.ndarray:
        return self.neighbour if kind == 0 else np.eye(LABELS) * (self.equal if kind == 1 else self.similar)


def other_form(span: Span, text: str, rng: random.Random) -> str:
    """A known mention as people also write it, which the strict patterns don't find."""
    mention = text[span.start : span.end]
    if span.kind == "email":
        return mention.replace("@", rng.choice([" (at) ", "[at]", " at "]))
    if span.kind == "ip":
        return mention.replace(".", rng.choice(["[.]", " . "]))
    number = digits(mention)
    if span.kind == "phone":
        number = rng.choice([number, number[-10:], number[-7:]])
        return rng.choice([number, f"{number[:3]}-{number[3:]}", f"({number[:3]}) {number[3:]}"])
    return rng.choice(["/", "."]).join(number[i : i + 4] for i in range(0, len(number), 4))


def examples(text: str) -> list[np.ndarray]:
    """Rows of label, features, neighbours' labels, and labels of equal and similar mentions."""
    known = strict_spans(text)
    rng = random.Random(zlib.crc32(text.encode("utf-8", "surrogatepass")))
    same = {key for s in known for key in identity(text[s.start : s.end])}
    rows = []

    def add(label: int, mention: str, start: int, equal: int = 0, similar: int = 0) -> None:
        near = [KINDS.index(s.kind) + 1 for s in known if 0 < abs(s.start - start) <= NEIGHBOUR_CHARS][:2]
        links = [np.bincount([k for k in kinds if k], minlength=LABELS) for kinds in (near, [equal], [similar])]
        rows.append(np.concatenate([[label], features(mention, text[max(0, start - 40) : start]), *links]))

    for span in known:
        label, mention = KINDS.index(span.kind) + 1, other_form(span, text, rng)
        whole = identity(mention)[0] == identity(text[span.start : span.end])[0]
        add(label, mention, span.start, *((label, 0) if whole else (0, label)))
        add(0, re.sub("[0-9]", lambda _: rng.choice("0123456789"), mention), span.start)
    for span in loose_mentions(text, known):
        mention = text[span.start : span.end]
        if same.isdisjoint(identity(mention)):
            add(0, mention, span.start)
    return rows


def train(rows: np.ndarray, steps: int = 1000, rate: float = 0.02, decay: float = 1e-5) -> Field:
    """Weights by pseudo-likelihood: each label given those of the linked mentions."""
    form, neighbour = np.zeros((LABELS, FEATURES)), np.zeros((LABELS, LABELS))
    links = np.zeros(2)
    if not len(rows):
        return Field(form, neighbour, 0.0, 0.0)
    label, x, near, equal, similar = np.split(rows, np.cumsum([1, FEATURES, LABELS, LABELS]), axis=1)
    wanted = np.eye(LABELS)[label[:, 0].astype(int)]
    weights = [form, neighbour, links]
    moments = [np.zeros_like(w) for w in weights]
    for _ in range(steps):
        score = x @ form.T + near @ neighbour + links[0] * equal + links[1] * similar
        score = np.exp(score - score.max(1, keepdims=True))
        missed = (wanted - score / score.sum(1, keepdims=True)) / len(rows)
        across = missed.T @ near
        steepest = [missed.T @ x, (across + across.T) / 2, np.array([(missed * equal).sum(), (missed * similar).sum()])]
        for w, g, m in zip(weights, steepest, moments, strict=True):
            g -= decay * w
            m += 0.01 * (g**2 - m)
            w += rate * g / (np.sqrt(m) + 1e-9)
    return Field(form, neighbour, *links.tolist())


def links_between(spans: list[Span], text: str, fixed: int) -> list[tuple[int, int, int]]:
    """Links between mentions: to the next one, and to the last and the first fixed one of equal
    or similar data. The first ``fixed`` spans have a known kind."""
    order = sorted(range(len(spans)), key=lambda i: spans[i].start)
    links = [(a, b, 0) for a, b in zip(order, order[1:]) if spans[b].start - spans[a].end <= NEIGHBOUR_CHARS]
    for kind in (1, 2):
        first: dict[str, int] = {}
        last: dict[str, int] = {}
        for i in [*range(fixed), *order]:
            whole, part = identity(text[spans[i].start : spans[i].end])
            key = whole if kind == 1 else part
            if i < fixed:
                first.setdefault(key, i)
                continue
            for j in {first.get(key), last.get(key)} - {None}:
                if kind == 1 or identity(text[spans[j].start : spans[j].end])[0] != whole:
                    links.append((j, i, kind))
            last[key] = i
    return links


def probabilities(field: Field, own: np.ndarray, links: list[tuple[int, int, int]]) -> np.ndarray:
    """Each mention's labels after loopy message passing over the links."""
    if links:
        a, b, kinds = np.array(links).T
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        edges = np.stack([field.edge(k) for k in range(3)])[np.concatenate([kinds, kinds])]
        back = np.roll(np.arange(len(source)), len(a))
        message = np.zeros((len(source), LABELS))
        for _ in range(PASSES):
            belief = own.copy()
            np.add.at(belief, target, message)
            sent = (belief[source] - message[back])[:, :, None] + edges
            top = sent.max(1, keepdims=True)
            message = np.log(np.exp(sent - top).sum(1)) + top[:, 0]
            message -= message.max(1, keepdims=True)
        own = own.copy()
        np.add.at(own, target, message)
    out = np.exp(own - own.max(1, keepdims=True))
    return out / out.sum(1, keepdims=True)


def added_spans(text: str, known: list[Span], field: Field) -> list[Span]:
    """Mentions that the field labels as personal data."""
    loose = loose_mentions(text, known)
    if not loose:
        return []
    spans = [*known, *loose]
    own = np.full((len(spans), LABELS), -50.0)
    own[np.arange(len(known)), [KINDS.index(s.kind) + 1 for s in known]] = 0
    for i, s in enumerate(loose, len(known)):
        own[i] = field.form @ features(text[s.start : s.end], text[max(0, s.start - 40) : s.start])
    found = probabilities(field, own, links_between(spans, text, len(known)))[len(known) :]
    best = found[:, 1:].argmax(1)
    return [
        Span(KINDS[k], s.start, s.end)
        for s, k, p in zip(loose, best, found[:, 1:].max(1), strict=True) if p >= LEAST_PROBABILITY
    ]


def trained_field(texts: DataFrame) -> Field:
    """A field trained on up to ``TRAINING_TEXTS`` different texts that hold an @ or a long number."""
    own = F.xxhash64("text")
    useful = texts.where(F.col("text").rlike("@|[0-9]{3}")).select(own.alias("own"), F.left("text", F.lit(TRAINING_CHARS)).alias("text"))
    share = min(1.0, 4 * TRAINING_TEXTS / max(1, useful.count()))
    drawn = useful.where(F.pmod("own", F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    sample = drawn.groupBy("own").agg(F.min("text").alias("text")).orderBy("own").limit(TRAINING_TEXTS).toArrow()
    rows = [row for text in sample.column("text").to_pylist() for row in examples(text)]
    return train(np.array(rows))


SPANS = "array<struct<kind: string, start: int, end: int, strict: boolean>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: kind, start and end in characters, and whether a strict
    pattern found it.

    ``docs`` has doc_id and text. Null and empty texts have no spans. Repeated rows are returned as
    often as they occur. Spans are ordered by kind and start. Those of different kinds may overlap if
    strict patterns found them.
    """
    field = trained_field(docs)

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            text = text.as_py() or ""
            known = strict_spans(text)
            spans = [(s, True) for s in known] + [(s, False) for s in added_spans(text, known, field)]
            spans.sort(key=lambda s: (KINDS.index(s[0].kind), s[0].start))
            out.append([{**s._asdict(), "strict": strict} for s, strict in spans])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())])
        return pa.array(out, pa.list_(kind))

    return docs.select("doc_id", find("text").alias("spans"))


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document's strict finds by kind, a hash of them, and all spans as text."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in KINDS], F.sha2(_joined(strict), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


ship_by_value(__name__)
