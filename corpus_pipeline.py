"""From raw documents to training tokens, in five stages.

Each stage is a function of (session, documents, folder of the tables). It
works on all that its predecessor kept; its result is written as Parquet and
read again as the documents of the next. All but the last return the columns
of ``documents``. The last adds each document's place in the training order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.llm.bpe import bpe_encode
from lumenstat.llm.jobs import WORD_TOKENIZER, tokenizer_path
from lumenstat.llm.mixing import in_training_order
from lumenstat.llm.ngram_join import keep_one
from lumenstat.llm.pii import mask_personal_data
from lumenstat.llm.quality import keep_good
from lumenstat.session import checkpoint_root
from lumenstat.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one(docs)


def mask_private(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with personal data masked; their length follows the text."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in training order: the files, read by name, mix the sources
    in their target proportions."""
    return in_training_order(docs)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of each document, without its text.

    Files are not read in the order of their names, so ``file`` and ``row``, the
    document's place in the files of ``docs``, keep the order they were written
    in: sorted by both, the result is in training order."""
    placed = docs.withColumns({"file": F.col("_metadata.file_name"), "row": F.col("_metadata.row_index")})
    coded = bpe_encode(placed, tokenizer_path(WORD_TOKENIZER)).drop("text")
    return coded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", drop_poor),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_private),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table ``documents``. Results between stages are
    kept in a new folder under the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, base)
