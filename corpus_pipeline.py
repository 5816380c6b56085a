"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before has kept, written as Parquet in between, so a
lost executor or a failed stage costs that stage only. All but the last return the columns
of the documents table, whatever they are.

Rows without a ``doc_id`` end at the first stage: no later decision can refer to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.line_quality import fit_line_model, judge
from feedforge.llm.near_copies import near_copy_groups
from feedforge.llm.packing import pack_documents
from feedforge.llm.repeated_passages import remove_repeated_passages
from feedforge.llm.runtime import stored
from feedforge.llm.surrogates import replace_personal_data


def _only(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that ``doc_id, kept`` rows keep, with their own columns."""
    kept = verdicts.where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"] == kept["kept_id"], "left_semi")


def _with_text(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The documents with the ``new_text`` of ``new_id``, and ``n_chars`` after it, if they have one."""
    found = docs.join(texts, docs["doc_id"] == texts["new_id"])
    new = {"text": texts["new_text"], "n_chars": F.length(texts["new_text"]).cast("long")}
    return found.select(*(new[c].alias(c) if c in new else docs[c] for c in docs.columns))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are boilerplate, repeat themselves or have almost no words."""
    model = fit_line_model(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _only(docs, judge(spark, docs, model))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of each id."""
    return _only(docs, near_copy_groups(spark, docs)).dropDuplicates(["doc_id"])


def passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    cut = remove_repeated_passages(spark, docs)
    return _with_text(docs, cut.select(F.col("doc_id").alias("new_id"), F.col("kept_text").alias("new_text")))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    clean = replace_personal_data(spark, docs)
    return _with_text(docs, clean.select(F.col("doc_id").alias("new_id"), F.col("text").alias("new_text")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return pack_documents(spark, docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("passages", passages),
    ("personal_data", personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
