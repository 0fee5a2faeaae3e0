"""From raw documents to a training corpus, in five stages.

Each stage takes (spark, docs, folder of tables) and returns the documents it
lets through; its result is stored before the next one starts. Rows may repeat
a doc_id, so decisions are joined back on a key of each row.

Null texts and texts without characters go in the first stage, unless nothing
is labelled. Documents may have further columns of any name; they are kept. An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.decontamination import find_benchmark_passages
from churnwise.llm.mixing import mix_sources
from churnwise.llm.near_duplicates import near_duplicates
from churnwise.llm.personal_data import mask_personal_data, train_tagger
from churnwise.llm.quality import fit_resampler, sampling
from churnwise.llm.tables import free_name, read_table, stored, with_row_keys


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that resemble the raw corpus more than its well-labelled part."""
    _, _, kept = sampling(docs, fit_resampler(docs, read_table(spark, folder, "labels")))
    return docs.where(kept)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id.

    Texts without words resemble nothing; of these, one row is kept for each doc_id and text.
    """
    key = free_name(docs, "_row")
    rows = with_row_keys(docs, key)
    groups = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    known = rows.select(F.col(key).alias("row"), "doc_id", F.sha2("text", 256).alias("digest"))
    wordless = F.col("n_shingles") == 0
    group = [F.when(~wordless, F.col("component_id")).alias("component"), F.when(wordless, F.struct("doc_id", "digest")).alias("same")]
    kept = groups.join(known, "row").groupBy(*group).agg(F.min(F.struct("doc_id", "row")).alias("first"))
    return rows.join(kept.select(F.col("first.row").alias(key)), key, "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    key = free_name(docs, "_row")
    rows = with_row_keys(docs, key)
    found = find_benchmark_passages(rows.select(F.col(key).alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return mask_personal_data(docs, train_tagger(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target sizes.

    A new column ``copy`` counts from 1; where documents have that column, the
    new one is ``copy_``.
    """
    key, copy, copies = (free_name(docs, name) for name in ("_row", "copy", "_copies"))
    rows = with_row_keys(docs, key)
    taken = mix_sources(rows.select("doc_id", "text", "source", F.col(key).alias("row")), keys=("row",)).where("copies > 0")
    mixed = rows.join(taken.select(F.col("row").alias(key), F.col("copies").alias(copies)), key)
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))).alias(copy))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", mask_private_data),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the table ``documents`` through all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
