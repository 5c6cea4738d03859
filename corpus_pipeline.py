"""Prepare a corpus of documents for language-model training, stage by stage.

Each stage takes (spark, docs, root), where ``root`` is the folder of the landed tables,
and returns what it keeps. Between stages the documents are written as Parquet, so a lost
executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.decontamination import drop_contaminated
from gridlake.llm.mixing import mix_sources
from gridlake.llm.quality import fit, with_score
from gridlake.llm.sharding import assign_shards
from gridlake.llm.simhash import drop_near_duplicates
from gridlake.session import work_dir
from gridlake.sources.tables import read_table

SHARDS = 40
#: Passes over the most repeated source for each pass over the least repeated one.
MAX_REPEATS = 2.0


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that their nearest labelled neighbours call good."""
    model = fit(docs, read_table(spark, root, "labels"))
    return with_score(docs, model, name="__score").where(F.col("__score") >= 0.5).drop("__score")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_unseen_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, those of smaller sources repeated towards even weights."""
    return mix_sources(docs, max_repeats=MAX_REPEATS).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with the shard that each belongs to and its place there."""
    return assign_shards(docs, "doc_id", SHARDS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unseen_benchmarks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs, folder = read_table(spark, root, "documents"), work_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{n}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
