"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir), works on
every document the step before it kept, and returns a DataFrame that is written
as Parquet and read again for the next step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.decontamination import drop_contaminated
from chandlery.llm.line_dedup import drop_repeated_lines
from chandlery.llm.packing import pack_documents
from chandlery.llm.set_join import similar_groups
from chandlery.llm.toxicity import fit_on_labels, score_texts, TOXIC_FROM
from chandlery.llm.workspace import stored
from chandlery.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the toxicity model, fitted on the labelled ones, scores as toxic."""
    model = fit_on_labels(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return score_texts(docs, model).where(F.col("_toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of lines that occurred earlier. A document of which nothing
    is left only repeated others, and goes; one that was empty before stays."""
    thinned = drop_repeated_lines(docs)
    return thinned.where((F.col("_removed_lines") == 0) | (F.trim(F.translate("text", "\n\t\r", "   ")) != "")).select(
        *docs.columns
    )


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near copies: the one with the smallest id,
    and of rows that share it, with the smallest text hash. Of rows with equal id
    and text, one stays. Ids may repeat or be null."""
    groups = similar_groups(docs)
    is_first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("component_hash"))
    rows = groups.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.count(F.lit(1)).alias("_rows"), F.bool_or(is_first).alias("_first")
    )
    not_single = stored(rows.where(~F.col("_first") | (F.col("_rows") > 1)), "corpus-copies")
    same = docs["doc_id"].eqNullSafe(not_single["_id"]) & (F.xxhash64(docs["text"]) == not_single["_hash"])
    repeated = docs.join(not_single.where("_first"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(not_single, same, "left_anti").unionByName(repeated)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences, with the vocabulary in ``$TOKENIZER_DIR``."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
