"""Operators on documents, against brute force and on odd rows. All texts are made up."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from audience_engine.llm import byte_bpe, language_id, near_texts, packing, quality, toxicity

DOC = "doc_id long, text string, lang string, source string, n_chars long, score double, language string"


def docs_of(spark, texts, lang=None, source="s"):
    rows = [(i, t, lang, source, 0, 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


ODD = [None, "", " \n ", "one", "one", "ÄÖ ü", "1 2 3", "word " * 30_000, "a" * 50_000]


def brute_groups(texts):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), group[i]) for i, s in enumerate(sets)]


def test_near_texts_equal_brute_force(spark):
    rng = random.Random(3)
    base = [[rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(60)] for _ in range(6)]
    texts = list(ODD)
    for words in base:
        for _ in range(14):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(60)] = "changed" + str(rng.randrange(5))
            texts.append(" ".join(copy))
    found = near_texts.near_duplicate_groups(docs_of(spark, texts)).collect()
    assert sorted(map(tuple, found)) == brute_groups(texts)


def test_parities_never_claim_too_large_a_difference():
    rng = np.random.default_rng(5)
    for size in (0, 1, 2, 63, 64, 65, 700):
        for other in (0, 1, 50, 900):
            pool = rng.integers(0, 2**63, size + other + 1, dtype=np.uint64)
            a, b = np.unique(pool[:size]), np.unique(pool[size // 2 : size + other])
            claimed = near_texts.least_difference(near_texts.parity(a), near_texts.parity(b))
            assert claimed <= len(np.setxor1d(a, b))


def test_repeated_ids_keep_their_own_texts(spark):
    text = " ".join(map(str, range(40)))
    rows = [(1, text), (1, "something else entirely that is not near"), (2, text + " 41")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_texts.near_duplicate_groups(docs).collect()
    assert sorted(map(tuple, found)) == [(1, 3, 1), (1, 36, 1), (2, 37, 1)]


def test_near_texts_of_an_empty_table(spark):
    assert near_texts.near_duplicate_groups(docs_of(spark, [])).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(map(str, range(40)))
    docs = docs_of(spark, [text, text.upper(), text + " 41", "other", None])
    kept = near_texts.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4]


def test_tree_encoding_equals_encoding_at_once(monkeypatch):
    encoding = byte_bpe.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS))
    monkeypatch.setattr(byte_bpe, "LEAF_CHARS", 8)
    monkeypatch.setattr(byte_bpe, "FIRST_WINDOW", 2)
    rng = random.Random(0)
    for _ in range(1500):
        text = "".join(rng.choice("ab .'sl\n\t\x1c é1") for _ in range(rng.randrange(90)))
        ids = byte_bpe.encode(text, encoding)
        assert ids.tolist() == encoding.encode_ordinary(text)
        assert byte_bpe.decode(ids, encoding) == text.encode()


def test_bytes_round_trip_in_a_table(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs_of(spark, ODD), ranks), ranks).collect()
    assert [bytes(r.bytes).decode() for r in sorted(rows)] == [t or "" for t in ODD]


def test_packing_holds_every_id_once(spark):
    tokenizer = packing.default_tokenizer()
    rng = random.Random(1)
    texts = ODD + ["Some, words! " * rng.randrange(1, 400) for _ in range(80)]
    pieces = packing.pack(docs_of(spark, texts).coalesce(1), tokenizer).collect()
    plain = packing.WordIds(tokenizer).tokenizer
    windows, by_doc = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == windows.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length
        windows[p.sequence_id] = p.offset + p.length
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(by_doc.get(p.doc_id, b"")) // 4
        by_doc[p.doc_id] = by_doc.get(p.doc_id, b"") + bytes(p.ids)
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert np.frombuffer(by_doc[i], "<u4").tolist() == ids
    assert max(windows.values()) <= packing.CAPACITY
    assert sum(windows.values()) > 0.95 * packing.CAPACITY * len(windows)


def test_words_have_the_ids_of_the_whole_text():
    words = packing.WordIds(packing.default_tokenizer())
    for text in ["", "İstanbul ΣΑΣ ßẞ ﬁne क़लम x's don't Å ª ㎏ ¼ Ⅷ ĠĠ 日本語 😀", "a\x1cb a\x1f \x85c", "don't, Stop! x1y2 a_b"]:
        whole = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole


def test_counts_of_a_text():
    text = "a b c\na b c\n\n\nxy# é\n"
    assert quality.text_counts(text) == (8, 10, 1, 1, 6)
    assert quality.text_counts(None) == (0, 0, 0, 0, 0)


def test_outliers_of_a_pool_are_rejected(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    sound = [" ".join(word() for _ in range(rng.randrange(60, 200))) for _ in range(300)]
    junk = [" ".join(word() + "###" for _ in range(100)) for _ in range(20)]
    docs = docs_of(spark, sound + junk + ODD)
    kept = {r.doc_id for r in quality.sound_documents(spark, docs, "").collect()}
    assert kept == set(range(300))


def test_outliers_of_small_groups_are_rejected(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    sound = lambda: " ".join(word() for _ in range(rng.randrange(60, 200)))
    junk = lambda: " ".join(word() + "###" for _ in range(100))
    groups = [("xx", "large", 250), ("xx", "small", 20), ("yy", "s", 20), (None, None, 5)]
    rows = [(lang, source, text()) for lang, source, n in groups for text in [sound] * n + [junk] * 2]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    for part in (docs, docs.where("lang = 'yy'")):
        kept = quality.sound_documents(spark, part, "").collect()
        assert len(kept) == part.where("text not like '%#%'").count()
        assert not any("#" in r.text for r in kept)


def test_a_lone_document_is_kept(spark):
    docs = docs_of(spark, [" ".join(map(str, range(60))), "short", None], source=None)
    assert [r.doc_id for r in quality.sound_documents(spark, docs, "").collect()] == [0]


def test_language_of_unseen_texts(spark):
    rng = random.Random(4)
    words = {"xx": ["alpha", "gamma", "delta", "omega"], "yy": ["uno", "tres", "siete", "nueve"]}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) + rng.choice(["", "s", "n"]) for _ in range(n))
    rows = [(i, text(lang, 80), lang) for i in range(40) for lang in words]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [text("xx", 30), text("yy", 30), *ODD[:3], "12 34"]
    found = language_id.identify_languages(docs_of(spark, texts), profiles).orderBy("doc_id").collect()
    assert [r.language.lang for r in found] == ["xx", "yy", "und", "und", "und", "und"]
    assert [r.language.rejected for r in found] == [False, False, True, True, True, True]


def test_copies_are_left_out_before_the_sample_is_collected(spark, monkeypatch):
    rows = [("the same text", "xx")] * 300 + [("another text", "xx"), ("the same text", "yy")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    collected, frame = [], type(docs)
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: collected.append(collect(df)) or collected[-1])
    profiles = language_id.learn_profiles(docs)
    assert {p.lang: set(p.sample.decode().split("\n")) for p in profiles} == {
        "xx": {"the same text", "another text"}, "yy": {"the same text"},
    }
    assert max(map(len, collected)) == 3


def test_toxic_sentences_are_learned_from_document_labels(spark):
    rng = random.Random(5)
    line = lambda: " ".join(rng.choice("red blue green house tree road".split()) for _ in range(8)) + "."
    texts, labels = [], []
    for i in range(300):
        lines = [line() for _ in range(6)]
        if i % 4 == 0:
            lines[rng.randrange(6)] = "You nasty badword there."
        texts.append(" ".join(lines))
        labels.append((i, int(i % 4 == 0)))
    docs = docs_of(spark, texts)
    model = toxicity.learn(docs, spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int"))
    tests = ["red house. A badword nasty road. blue tree.", "red house. blue tree.", *ODD]
    found = toxicity.score_documents(docs_of(spark, tests), model).orderBy("doc_id").collect()
    assert [r.toxicity.score >= 0.5 for r in found] == [True] + [False] * (len(tests) - 1)
    span = found[0].toxicity.sentences[0]
    assert tests[0][span.start : span.end].strip() == "A badword nasty road."


def test_no_labels_give_a_defined_score(spark):
    docs = docs_of(spark, ["a"])
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_documents(docs, model).first().toxicity.score == 0


@pytest.mark.parametrize("text", ["", "abc", "é" * 1000])
def test_base32_digest(spark, text):
    from audience_engine.llm.warc import base32_sha1

    found = spark.range(1).select(base32_sha1(F.lit(text).cast("binary"))).first()[0]
    assert found == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_near_texts_link_through_documents_without_an_id(spark):
    words = [f"w{i}" for i in range(60)]
    near = lambda *changed: " ".join("new" if i in changed else w for i, w in enumerate(words))
    rows = [(1, near(0)), (None, near(59)), (2, near(59, 30)), (None, "alone"), (None, None)]
    found = near_texts.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 1), (1, 1), (2, 1)]


def test_frequent_shingles_stay_bounded_when_many_are_equally_frequent(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "MOST_FREQUENT", 5)
    monkeypatch.setattr(near_texts, "MOST_COUNTED", 3)
    rows = [(None, i, 4 + i // 20) for i in range(40)] + [(1, None, None)]
    values, counts = near_texts._frequent(spark.createDataFrame(rows, "doc_id long, shingle long, found long"))
    assert values.tolist() == [20, 21, 22, 23, 24] and counts.tolist() == [5] * 5


def test_texts_of_one_template_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "FEW_SETS", 3)
    words = "the quick brown fox jumps over the lazy dog at".split()
    texts = [" ".join(words[: 7 + i % 4] + [f"x{i}"]) for i in range(60)] + [" ".join([*words, f"x{i}", "now"]) for i in range(20)]
    found = near_texts.near_duplicate_groups(docs_of(spark, texts)).collect()
    assert sorted(map(tuple, found)) == brute_groups(texts)


def test_number_signs_are_not_letters():
    profiles = [("en", language_id._compressor(b"the words of a text"))]
    found = [language_id.classify(t, profiles)["lang"] for t in ("²", "½ ①", "Ⅷ", "_ 12", "é", "1 a")]
    assert found == ["und"] * 4 + ["en"] * 2
