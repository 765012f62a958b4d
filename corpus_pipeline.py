"""A training corpus from raw documents, in five stages.

Each stage is a function of the session, the documents its predecessor kept
and the folder with the tables.  Its result is written as Parquet and read
back before the next stage starts, so a lost executor costs one stage at most.

    spark-submit corpus_pipeline.py <tables folder> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from monsoon.llm.decontamination import drop_contaminated
from monsoon.llm.near_duplicates import drop_near_duplicates
from monsoon.llm.quality_rules import drop_low_quality
from monsoon.llm.repeated_text import drop_repeated_text
from monsoon.llm.subwords import tokenize
from monsoon.session import new_work_dir
from monsoon.sources.tables import read_table

STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_text),
    ("benchmark passages", drop_contaminated),
    ("subwords", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the result is the last one's."""
    docs = read_table(spark, sf_dir, "documents")
    root = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
