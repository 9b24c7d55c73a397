"""Personal data in texts. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from audience_engine.llm import personal_data as people

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """Every pattern as it reads, over the whole text."""
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m.group())
            odd = [int(d) for d in number[-1::-2]]
            even = [sum(divmod(2 * int(d), 10)) for d in number[-2::-2]]
            valid = {
                "email": True, "phone": 9 <= len(number) <= 15,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                "card": 13 <= len(number) <= 19 and (sum(odd) + sum(even)) % 10 == 0,
            }
            if valid[kind]:
                found.append((kind, *m.span()))
    return found


def test_strict_finds_equal_the_plain_patterns():
    rng = random.Random(7)
    parts = ["a", "é", "1", "25", "0004", ".", "@", "-", " ", "+", "(", "%", "4532015112830366", "b.c@d.e"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(20)))
        assert list(map(tuple, people.strict_spans(text))) == plain_spans(text), text


KNOWN = [
    "Call +1 (068) 555-2748 today", "My card 4532015112830366 is lost", "Write jo.x@mail.example.com please",
    "The host 10.20.30.140 is down", "Order 12345678 of 9807915762804491 parts",
]
AGAIN = {
    "Call +1 (068) 555-2748. Later it is 068-555-2748 again": ("phone", "068-555-2748"),
    "Card 4532015112830366, so 4532.0151.1283.0366 it is": ("card", "4532.0151.1283.0366"),
    "Write jo.x@mail.example.com or jo.x (at) mail.example.com": ("email", "jo.x (at) mail.example.com"),
    "Host 10.20.30.140 means 10[.]20[.]30[.]140 here": ("ip", "10[.]20[.]30[.]140"),
}


def test_other_forms_of_known_data_are_found_and_strangers_are_not(spark):
    texts = [f"{text} {i}" for text in KNOWN for i in range(60)] + [None, "", "x" * 200_000, "1 " * 50_000]
    found = people.find_personal_data(
        spark.createDataFrame([(i, t, "s") for i, t in enumerate([*AGAIN, *texts])], "doc_id long, text string, spans string")
    ).collect()
    spans = {r.doc_id: r.spans for r in found}
    for i, (text, wanted) in enumerate(AGAIN.items()):
        assert [(s.kind, text[s.start : s.end]) for s in spans[i] if not s.strict] == [wanted]
    rest = [s for i, found in spans.items() if i >= len(AGAIN) for s in found]
    assert len(rest) == 4 * 60 and all(s.strict for s in rest)
    for text in AGAIN:  # the same mention without the known one before it
        alone = text[text.index(" ", 40 if "Write" not in text else 30) :]
        assert people.strict_spans(alone) == []


def test_labels_travel_along_distant_links():
    field = people.Field(np.zeros((5, people.FEATURES)), np.zeros((5, 5)), 6.0, 6.0)
    own = np.zeros((4, 5))
    own[:, 0] = 1.0
    own[0] = [-50, -50, -50, -50, 0]
    found = people.probabilities(field, own, [(0, 1, 1), (1, 2, 2)])
    assert found[1].argmax() == found[2].argmax() == 4 and found[3].argmax() == 0


def test_texts_without_personal_data_have_no_spans(spark):
    docs = spark.createDataFrame([(1, "nothing here"), (1, "nothing here"), (None, None)], "doc_id long, text string")
    assert [r.spans for r in people.find_personal_data(docs).collect()] == [[], [], []]
    assert people.find_personal_data(docs.limit(0)).collect() == []
