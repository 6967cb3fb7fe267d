"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept, written as Parquet in
between, so a lost executor never repeats the earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealerflow.llm.mixing import mix_documents
from dealerflow.llm.near_duplicates import keep_one_of_each
from dealerflow.llm.packing import pack_documents
from dealerflow.llm.private_data import mask_private_data
from dealerflow.llm.quality_rules import keep_good
from dealerflow.llm.tokens import tokenizer_file
from dealerflow.session import new_work_dir


def _bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers 2 MB at a time.

    Workers of all stages share an executor's memory outside the heap, and hold
    several copies of a batch while they convert it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules, weighed together, take for good."""
    _bound_batches(spark)
    return keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of exact or near copies."""
    _bound_batches(spark)
    return keep_one_of_each(docs)


def mask(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data masked."""
    _bound_batches(spark)
    return mask_private_data(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Stretches of documents, some repeated, in the sources' target shares."""
    _bound_batches(spark)
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, each with its place in a training sequence."""
    _bound_batches(spark)
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_tokens=True)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", deduplicate),
    ("personal data", mask),
    ("source mix", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder and return the packed pieces.

    The stages' results stay below the shared folder that ``spark.checkpoint.dir``
    names, in one new folder for each run.
    """
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
