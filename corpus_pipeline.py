"""Documents prepared for training, stage by stage.

Texts of unclear language go first, then those that break the quality rules or stand out
from their source. One document of each near-duplicate group stays, and the rest is packed
into training windows. Each stage's result is written, and the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audience_engine.llm.common import read_table, stored
from audience_engine.llm.language_id import confident_documents
from audience_engine.llm.near_texts import one_of_each_group
from audience_engine.llm.packing import packed_corpus
from audience_engine.llm.quality import sound_documents

STAGES = [
    ("language", confident_documents),
    ("quality", sound_documents),
    ("near duplicates", one_of_each_group),
    ("packing", packed_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
