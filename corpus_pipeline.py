"""From raw documents to training tokens: the stages of the corpus pipeline, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm import bpe, language_id, mixing, shingle_join
from rowsmith.session import fresh_folder, with_row_key
from rowsmith.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, in which no language can be told.

    Without labelled documents to learn from, all that have a letter stay.
    """
    languages, log_probabilities = language_id.learn_from_labels(docs)
    if not languages:
        return docs.where(language_id.has_letter(F.col("text")))
    found = language_id.predict(docs, languages, log_probabilities)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group whose five-word shingles agree to 80% or more: that with the smallest doc_id, null last.

    Rows are told apart by a key of their own, so doc_id may repeat or be null.
    """
    keyed = with_row_key(docs, "_row")
    groups = shingle_join.similar_groups(keyed.select(F.col("_row").alias("doc_id"), "text"), percent=80, words=5)
    ids = keyed.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
    first = ids.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return keyed.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut the sources' documents to the mix's target sizes."""
    return mixing.mixed_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's BPE ids, their number, and whether they decode to the text again."""
    model = bpe.read_model()
    both = bpe.decode_ids(bpe.encode_text(docs, model), model)
    return (both.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))
            .withColumn("decodes", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", mix_to_targets),
    ("encode", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        target = fresh_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
