"""The corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``run`` writes what a
stage returns to a table in the shared folder and gives that table to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.pipeline_stages import (
    drop_near_copies,
    drop_unreadable_languages,
    drop_copies,
    mix_sources,
    tokenize,
)
from panelcast.llm.tables import read_table, stored

STAGES = [
    ("language", drop_unreadable_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
