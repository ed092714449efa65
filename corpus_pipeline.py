"""From raw documents to token files: each stage reads what the one before it has written.

A stage takes the session, the documents and the folder of the other tables, and returns the documents
that go on; the last returns where each document lies in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstar.llm.decontamination import drop_leaks
from roadstar.llm.mixing import take_mix
from roadstar.llm.shared import stored, table
from roadstar.llm.simhash import keep_one_of_each_group
from roadstar.llm.token_files import write_and_read
from roadstar.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_leaks),
    ("source mix", take_mix),
    ("token files", write_and_read),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
