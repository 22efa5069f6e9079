"""From raw documents to packed token sequences, stage by stage.

Each stage reads what the one before it kept. All but the last return the
columns of ``documents``; the last returns the packing plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import near_duplicates, packing, quality, repeated_passages, toxicity
from tallyspark.llm.common import materialize, new_folder, read_documents, tokenizer_file


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    score = toxicity.scorer(toxicity.train(docs, toxicity.training_labels(spark, sf_dir)))
    return docs.where(score("text") < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the smallest id of each group of near duplicates, and all without words.

    Rows are told apart by id and text: a text stays when another one with its
    id goes. Of rows that repeat both, one stays at most, so that the passages
    they share are not cut from every copy.
    """
    row = F.xxhash64("doc_id", "text")
    found = near_duplicates.near_duplicates(docs.select(row.alias("doc_id"), "text"))
    groups = found.groupBy(F.col("doc_id").alias("row")).agg(F.min("component_id").alias("component"), F.count(F.lit(1)).alias("n"))
    rows = materialize(groups.join(docs.select(row.alias("row"), "doc_id").distinct(), "row"))
    first = rows.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")).select("first.row")

    same = F.xxhash64("d.doc_id", "d.text") == F.col("r.row")
    kept = docs.alias("d").join(rows.join(first, "row", "left_anti").select("row").alias("r"), same, "left_anti")
    repeated = materialize(rows.join(first, "row", "left_semi").where("n > 1").select("row"))
    if repeated.isEmpty():
        return kept
    once = kept.alias("d").join(repeated.alias("r"), same, "left_anti")
    return once.unionByName(kept.alias("d").join(repeated.alias("r"), same, "left_semi").dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages that occur more than once.

    A character of which a cut leaves only a part goes as well.
    """
    return repeated_passages.without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again."""
    docs = read_documents(spark, sf_dir)
    folder = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
