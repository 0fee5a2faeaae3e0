"""Corpus jobs over a folder of tables: f(spark, tables_folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.decontamination import find_benchmark_passages
from churnwise.llm.katz import score_texts
from churnwise.llm.language import identify_language, train
from churnwise.llm.mixing import mix_sources
from churnwise.llm.near_duplicates import near_duplicates
from churnwise.llm.personal_data import find_personal_data, train_tagger
from churnwise.llm.quality import fit_resampler, sampling
from churnwise.llm.runs import find_runs
from churnwise.llm.secrets import find_secrets
from churnwise.llm.set_join import similar_sets
from churnwise.llm.tables import read_table
from churnwise.llm.top_k import top_k
from churnwise.llm.url_filter import UrlRule, judge_urls

URL_RULES = [
    UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/"),
]


def fold(parts: int) -> Column:
    """A stable part number from 0 to ``parts`` - 1 for each doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one fifth of them is held out from training."""
    docs = read_table(spark, folder, "documents")
    net = train(docs, learn_from=fold(5) != 0)
    return identify_language(docs, net).select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, folder, "documents")
    return find_personal_data(docs, train_tagger(docs))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take each document so that sources share the corpus 5 : 2 : 1 in turn."""
    mix = mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings closest to every hundredth one, by exact inner product."""
    return top_k(read_table(spark, folder, "embeddings"), is_query=F.col("vec_id") % 100 == 0)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document, and whether the quality filter keeps it."""
    docs = read_table(spark, folder, "documents")
    weight, key, kept = sampling(docs, fit_resampler(docs, read_table(spark, folder, "labels")))
    return docs.select("doc_id", weight.alias("log_weight"), key.alias("sampling_key"), kept.alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, compared by pairs of neighbouring words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that repeat a benchmark item."""
    return find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document; one tenth of them is held out from training."""
    scored = score_texts(read_table(spark, folder, "documents"), learn_from=fold(10) != 0)
    return scored.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each document: their number, the strongest one, and digests of all of them and of what is left."""
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    # The largest length / period; of equal ones the first. Cross products compare exactly.
    best = F.reduce(F.slice("runs", 2, F.size("runs")), F.get("runs", F.lit(0)), lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    found = find_runs(docs).select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.when(F.size("runs") > 0, best).alias("best"), listed.alias("listed"), "collapsed")
    return found.select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("listed", lambda r: F.concat(r, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85% of their four-word shingles, by exact set similarity."""
    return similar_sets(read_table(spark, folder, "documents"), shingle_words=4, percent=85)
