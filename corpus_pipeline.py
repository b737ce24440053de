"""From raw documents to token ids: remove toxic, repeated and benchmark documents, then encode the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandspark.llm.common import documents, stored
from demandspark.llm.decontamination import drop_contaminated
from demandspark.llm.exact_dedup import drop_exact_duplicates
from demandspark.llm.near_dedup import drop_near_duplicates
from demandspark.llm.pieces import encode_corpus
from demandspark.llm.toxicity import drop_toxic

#: Each function takes the session, the documents so far and the folder of tables.
STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's table is stored before the next one reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
