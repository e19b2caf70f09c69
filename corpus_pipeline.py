"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes the session, the documents that its predecessor kept and
the folder of the corpus tables; all but the last return the columns of ``documents``. ``run`` applies
them, writing each result to the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import near_texts, packing, toxicity
from starloom.llm.jobs import default_tokenizer
from starloom.llm.lines import drop_repeated_lines
from starloom.llm.spans import drop_repeated_passages
from starloom.session import materialize_table

#: Documents with this toxicity score or more are left out.
TOXIC = 0.3


def _with_text_of(docs: DataFrame, cleaned: DataFrame) -> DataFrame:
    """``cleaned`` in the columns of ``docs``, with ``n_chars`` as its texts now are."""
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out toxic documents, as a classifier fitted on the labelled ones scores them."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score(docs, model).where(F.col("score") < TOXIC).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep lines that many documents share in the first of these only."""
    return _with_text_of(docs, drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of nearly equal ones."""
    dropped = near_texts.near_text_groups(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document holds as well."""
    return _with_text_of(docs, drop_repeated_passages(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut and combine the documents' tokens into sequences of 1024."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_duplicates),
    ("passage dedup", drop_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn, from the ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
