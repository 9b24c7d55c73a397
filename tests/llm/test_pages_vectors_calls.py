"""Operators on pages, vectors and tool calls. All pages and calls are made up."""

from __future__ import annotations

import json
import random

import numpy as np

from audience_engine.llm import main_text, near_vectors, warc
from audience_engine.llm.tool_calls import link_tool_calls
from audience_engine.sources.workspace import new_work_dir

PAGE = "page_id long, url string, html string"


def test_common_lines_are_a_longest_common_subsequence(monkeypatch):
    rng = random.Random(1)
    for bits in (1 << 28, 6):
        monkeypatch.setattr(main_text, "MOST_BITS", bits)
        for _ in range(300):
            a, b = ([rng.choice("abcd") for _ in range(rng.randrange(11))] for _ in range(2))
            table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
            for i, x in enumerate(a):
                for j, y in enumerate(b):
                    table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
            found = main_text.common_lines(a, b)
            rest = iter(b)
            assert len(found) == table[-1][-1] and all(a[i] in rest for i in found)


def test_shared_lines_go_and_articles_stay(spark):
    plain = "<body><div>Welcome to us</div><p>{}</p><div>All rights</div>"
    declared = "<nav>Home</nav><article><p>Same&amp;\n text</p><form>Mail</form></article><p>Late news</p>"
    rows = [
        (1, "http://a.org/x/1", plain.format("First")), (2, "http://a.org/x/2", plain.format("Second")),
        (3, "http://b.org/1", declared), (4, "http://b.org/2", declared), (5, None, None), (6, "", ""),
    ]
    found = main_text.extract_main_text(spark.createDataFrame(rows, PAGE).coalesce(1)).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[3] == texts[4] == "Same& text" and texts[5] == texts[6] == ""
    assert "First" in texts[1] and "Second" in texts[2]


def test_pages_with_articles_are_compared_too(spark):
    """The teasers are longer than the articles, and only the next page shows that they are no main text."""
    teasers = '<div class="related"><article>A long teaser that all pages of the site repeat</article></div>'
    page = "<article><p>{}</p><p>Shared</p></article>" + teasers
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(3)] + [(3, "http://b.org/", teasers)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, PAGE)).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts == {i: f"{i}\n\nShared" for i in range(3)} | {3: "A long teaser that all pages of the site repeat"}


def test_copies_of_a_page_keep_their_text(spark):
    plain = "<body><div>Welcome to us</div><p>{}</p><div>All rights</div>"
    urls = ["a.org/x/1", "a.org/x/1?again", "a.org/x/1", "a.org/z", "b.org/", "b.org/?again"]
    rows = [(i, f"http://{url}", plain.format("First")) for i, url in enumerate(urls)]
    rows.append((9, "http://a.org/x/2", plain.format("Second")))
    found = main_text.extract_main_text(spark.createDataFrame(rows, PAGE)).collect()
    texts = {r.page_id: r.text for r in found}
    assert [texts[i] for i in (0, 1, 2, 3, 9)] == ["First"] * 4 + ["Second"]
    assert texts[4] == texts[5] == "Welcome to us\n\nFirst\n\nAll rights"


def test_pages_are_compared_across_partitions(spark):
    plain = "<body><div>Welcome to us</div><p>Text {}</p><div>All rights</div>"
    rows = [(i, f"http://a.org/{i}", plain.format(i)) for i in range(8)]
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged)
    spark.conf.set(merged, "false")
    try:
        found = main_text.extract_main_text(spark.createDataFrame(rows, PAGE)).collect()
    finally:
        spark.conf.set(merged, before)
    assert {r.page_id: r.text for r in found} == {i: f"Text {i}" for i in range(8)}


def test_texts_are_shuffled_packed(spark):
    """What the join of texts and shared lines shuffles is smaller than the texts."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(3, 10))) for _ in range(300)]
    text = lambda: " ".join(rng.choices(words, k=1000))
    rows = [(i, f"http://a.org/{i}", f"<article><p>{text()}</p><p>{text()}</p></article>") for i in range(40)]
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        pages = main_text.extract_main_text(spark.createDataFrame(rows, PAGE))
        found = {r.page_id: r.text for r in pages.collect()}
    finally:
        spark.conf.set(broadcast, before)
    assert found == {i: html[12:-14].replace("</p><p>", "\n\n") for i, _, html in rows}
    stages = pages._jdf.queryExecution().executedPlan().executedPlan().plan().collectLeaves()
    shuffled = sum(int(str(stages.apply(i).getRuntimeStatistics().sizeInBytes())) for i in range(stages.size()))
    assert 0 < shuffled < 0.6 * sum(map(len, found.values()))


def test_archives_store_equal_payloads_once(spark):
    odd = "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"
    rows = [(1, "u", "same"), (2, "u\r\nx", "same"), (3, "u", odd), (4, None, None), (5, "u", ""), (3, "u", odd)]
    path = new_work_dir(spark, "test-archives")
    warc.write_archives(warc.resolve_revisits(spark.createDataFrame(rows, PAGE)), path)
    found = sorted(
        (r.record_id, r.record_type, r.refers_to, bytes(r.payload).decode())
        for r in warc.read_archives(spark, path).collect()
    )
    assert found == [
        ("urn:page:1", "revisit", "urn:page:2", ""), ("urn:page:2", "response", None, "same"),
        ("urn:page:3", "response", None, odd), ("urn:page:3", "response", None, odd),
        ("urn:page:4", "revisit", "urn:page:5", ""), ("urn:page:5", "response", None, ""),
    ]


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    vectors = np.repeat(centres, 8, 0) + rng.normal(size=(320, 16)) * 0.3
    vectors[5] = vectors[4]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])]
    found = near_vectors.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= near_vectors.LEAST_COSINE
    links = {r.vec_id: r for r in found.collect()}
    counted = sum(links[i].n_links for i in range(320))
    assert 0.98 * (near.sum() - 320) <= counted <= near.sum() - 320
    assert links[5].component_id == links[4].component_id
    assert all(links[i].n_links == 0 and links[i].kept for i in range(320, 325))


def test_pairs_within_a_block_are_found_once_however_dense():
    rng = np.random.default_rng(1)
    for spread in (0.05, 0.3, 3.0):
        rows = rng.normal(size=32) + rng.normal(size=(600, 32)) * spread
        unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        a, b = near_vectors.close_pairs(unit, *near_vectors.binary_codes(unit), unit, 0.9, same=True)
        expected = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1))
        assert (a < b).all() and np.array_equal(np.stack([a, b], 1), expected)


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame([
        (1, "a", None, 1, "f", '{"b": 1.0, "a": {"z": [1, 2]}}'), (1, "b", "a", 0, "f", '{"b": "x"}'),
        (1, "c", "b", 2, "f", "{bad"), (1, "d", "e", 2, "g", "{}"), (1, "e", "d", 2, "g", "[]"),
        (None, "q", None, 1, "f", "{}"), (1, "a", None, 1, "f", '{"b": 1.0, "a": {"z": [1, 2]}}'),
    ], "conv_id int, call_id string, parent_id string, turn int, tool string, arguments string")
    results = spark.createDataFrame(
        [(1, "a", 2, "ok"), (1, "a", 3, "late"), (1, "w", 9, "lost")],
        "conv_id int, call_id string, turn int, content string",
    )
    schemas = spark.createDataFrame(
        [("f", "b", "number", True), ("f", "a", "object", True)],
        "tool string, parameter string, type string, required boolean",
    )
    rows = {r.call_id: r for r in link_tool_calls(calls, results, schemas).collect()}
    assert {k: r.depth for k, r in rows.items()} == {"a": 0, "b": 1, "c": 2, "d": None, "e": None, "w": None}
    assert rows["a"].message == '{"arguments":{"a":{"z":[1,2]},"b":1},"id":"a","result":"ok","tool":"f"}'
    assert rows["b"].problems == ["b is not number", "missing a"]
    assert rows["c"].problems == ["arguments are not a JSON object"]
    assert (rows["w"].status, json.loads(rows["w"].message)["result"]) == ("no call", "lost")
