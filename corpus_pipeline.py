"""A training corpus from raw documents, in five stages.

Every stage takes the documents that the one before it kept, and its result is
written to the shared folder before the next one reads it.  All but the last
return the columns of ``documents``.  Every stage takes rows as they come: a ``doc_id`` may be
missing or shared, and an empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import decontaminate, language, piece_sampling, pseudonyms, simhash
from pitwall.llm.shared import cut_lineage, delete_folder, read_table, shared_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised, under the recognised language; a text without a letter goes."""
    model = language.fit(read_table(spark, sf_dir, "documents"))
    found = language.with_language(docs, model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the smallest ``doc_id``, a null one only if there is no other.

    Rows are told apart by a number of their own, so a ``doc_id`` may be null or shared by different texts.
    """
    rows = cut_lineage(docs.withColumn("row_number", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(rows.select(F.col("row_number").alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    named = groups.select(F.col("doc_id").alias("row_number"), "component_id").join(rows.select("row_number", "doc_id"), "row_number")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_number"))
    firsts = named.groupBy("component_id").agg(first.alias("first")).select("first.row_number")
    return rows.join(firsts, "row_number", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that repeat no benchmark item; a null text repeats none."""
    return decontaminate.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms; a null text stays null."""
    return pseudonyms.pseudonymise(docs, key="trial key").withColumn("n_chars", F.char_length("text")).select(docs.columns)


def segment_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts as sampled vocabulary pieces; a null text has none."""
    return piece_sampling.encode(docs, F.col("doc_id"), piece_sampling.read_model())


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("pseudonyms", replace_personal_data),
    ("piece segmentation", segment_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            delete_folder(spark, f"{folder}/{number - 1}")
    return docs
