"""Legacy ledger documents, ledger upkeep and export."""

from __future__ import annotations

import json
import tracemalloc

import pyarrow as pa

from audience_engine.operators import ledger
from audience_engine.sources.ledger_files import check_documents, check_ledger_text, import_ledger

DOC_DDL = "doc_path STRING, written_at TIMESTAMP, body STRING"
PAIR_DDL = "campaign_id STRING, renter_id STRING"


def docs(spark, bodies):
    return spark.createDataFrame([(f"ledger/{i}.json", None, b) for i, b in enumerate(bodies)], DOC_DDL)


def pairs(df):
    return sorted(tuple(r) for r in df.collect())


def test_document_rules():
    assert check_ledger_text('{"c": ["a", "b"]}')[0]
    assert check_ledger_text("{}")[0]
    for bad in ["{not valid json", '{"c": ["a"', '["a"]', '{"c": "a"}', '{"c": [1]}', '{"c": ["a", null]}', None]:
        assert not check_ledger_text(bad)[0], bad
    ok, _, normalized = check_ledger_text('{"c": ["a"], "c": ["b"]}')
    assert ok and json.loads(normalized) == {"c": ["a", "b"]}


def test_import_keeps_valid_pairs_and_quarantines_the_rest(spark):
    bodies = ['{"camp_1": ["a", "b"], "camp_2": ["a"]}', '{"camp_1": ["a", "b"]}', "{}", "{not valid json",
              '{"camp_1": ["a", ', '{"camp_1": [1, 2]}', '{"camp_3": [" a", "A"]}']
    got, quarantine = import_ledger(docs(spark, bodies))
    assert pairs(got) == [("camp_1", "a"), ("camp_1", "b"), ("camp_2", "a"), ("camp_3", " a"), ("camp_3", "A")]
    assert sorted(r["doc_path"] for r in quarantine.collect()) == ["ledger/3.json", "ledger/4.json", "ledger/5.json"]
    assert all(r["reason"] for r in quarantine.collect())


def test_set_semantics_and_rerun(spark, scratch):
    path = scratch + "/ledger"
    assert pairs(ledger.read_ledger(spark, path)) == []
    ledger.record_sent(spark, path, spark.createDataFrame([("camp_1", "a"), ("camp_1", "b")], PAIR_DDL))
    ledger.record_sent(spark, path, spark.createDataFrame([("camp_1", "b"), ("camp_1", "c"), ("camp_1", "a")], PAIR_DDL))
    ledger.record_sent(spark, path, spark.createDataFrame([], PAIR_DDL))
    ledger.record_sent(spark, path, spark.createDataFrame([("camp_1", "c")], PAIR_DDL))
    assert pairs(ledger.read_ledger(spark, path)) == [("camp_1", "a"), ("camp_1", "b"), ("camp_1", "c")]
    assert ledger.read_ledger(spark, path, "camp_2").count() == 0


def test_only_successes_enter_the_ledger(spark):
    log = spark.createDataFrame(
        [("camp_1", "a", "sent"), ("camp_1", "b", "failed"), ("camp_1", "c", "skipped"), ("camp_1", None, "sent"),
         ("camp_1", "a", "sent")],
        "campaign_id STRING, renter_id STRING, outcome STRING")
    assert pairs(ledger.sent_pairs(log)) == [("camp_1", "a")]


def test_export_sorted_distinct_documents(spark):
    ledger_df = spark.createDataFrame([("camp_1", "b"), ("camp_1", "a"), ("camp_1", "b"), ("camp_2", "Z"),
                                       ("camp_2", "a")], PAIR_DDL)
    out = {r["campaign_id"]: r for r in ledger.export_ledger(ledger_df).collect()}
    assert out["camp_1"]["renter_ids"] == ["a", "b"]
    assert json.loads(out["camp_2"]["document"]) == {"camp_2": ["Z", "a"]}


def test_export_then_import_round_trip(spark):
    ledger_df = spark.createDataFrame([("camp_1", "b"), ("camp_1", "a"), ("camp_2", "é")], PAIR_DDL)
    exported = ledger.export_ledger(ledger_df).select("document").collect()
    back, quarantine = import_ledger(docs(spark, [r["document"] for r in exported]))
    assert pairs(back) == pairs(ledger_df) and quarantine.count() == 0


def read_documents(root):
    """Each campaign folder's part files joined in name order, parsed."""
    import os
    found = {}
    for folder in sorted(os.listdir(root)):
        if not folder.startswith("campaign_id="):
            continue
        parts = sorted(f for f in os.listdir(os.path.join(root, folder)) if f.startswith("part-"))
        text = "".join(open(os.path.join(root, folder, f), encoding="utf-8").read() for f in parts)
        found.update(json.loads(text))
    return found


def test_written_documents_round_trip(spark, scratch):
    # Made-up ids for the test: quotes, backslashes, non-ASCII text, repeats and NULLs.
    odd = ['say "hi"', "back\\slash", "ünï", "tab\there", "a", "a", None, "Z", "é", "😀"]
    rows = [("hot", f"r{i:05d}") for i in range(3000)] + [("hot", x) for x in odd]
    rows += [("cold", "only"), ('quote"campaign', "x"), ('quote"campaign', "x"), (None, "nobody")]
    df = spark.createDataFrame(rows, PAIR_DDL).repartition(4)
    out = f"{scratch}/docs"
    ledger.write_ledger_documents(df, out, num_ranges=9)
    expected = {r["campaign_id"]: list(r["renter_ids"]) for r in ledger.export_ledger(df).collect()
                if r["campaign_id"] is not None}
    assert read_documents(out) == expected
    assert expected["hot"][:3] == ["Z", "a", "back\\slash"] and len(expected["hot"]) == 3008


def test_documents_are_checked_one_at_a_time():
    body = json.dumps({"camp_1": [f"r_{i:016x}" for i in range(10_000)]})
    names, written = [f"ledger/{i}.json" for i in range(50)], pa.nulls(50, pa.timestamp("us"))
    batch = pa.RecordBatch.from_arrays([pa.array(names), written, pa.array([body] * 50)],
                                       ["doc_path", "written_at", "body"])
    tracemalloc.start()
    checked = [(b["doc_path"][0].as_py(), b["_check"][0]["valid"].as_py()) for b in check_documents(iter([batch]))]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert checked == [(name, True) for name in names]
    assert most < 15 * len(body)  # all documents together are 50 times as long
