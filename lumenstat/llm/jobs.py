"""The corpus operators applied to whole tables.

Each job takes the session and the folder that holds the tables
(``documents``, ``embeddings``) and returns one result row per input row of
interest, with integer ids and, where results are long, digests of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.llm.bpe import bpe_decode, bpe_encode
from lumenstat.llm.lexical import rank_documents
from lumenstat.llm.licenses import find_licenses
from lumenstat.llm.lm import score_texts
from lumenstat.llm.merkle import fingerprint, first_change, likeness, merkle_tree
from lumenstat.llm.mixing import mix_sources
from lumenstat.llm.ngram_join import ngram_join
from lumenstat.llm.pii import find_personal_data
from lumenstat.llm.quality import quality_rules
from lumenstat.llm.repair import COUNTS, repair_conversations, repair_report
from lumenstat.llm.token_counts import count_tokens
from lumenstat.llm.topk import top_k
from lumenstat.sources.tables import read_table


WORD_TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents").select("doc_id", "text")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the
    quality rules keep it."""
    judged = quality_rules(_documents(spark, base))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_stop_words", "failed_rules")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Number of tokens of each document, with digests of its token ids and of
    the text they decode to."""
    path = tokenizer_path(WORD_TOKENIZER)
    coded = bpe_decode(bpe_encode(_documents(spark, base), path).drop("text"), path)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def unigram_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of unigram tokens of each document, to plan training budgets."""
    return count_tokens(_documents(spark, base), tokenizer_path(PIECES))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth embedding."""
    return top_k(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Class and number of links of each document, where documents are linked
    if their five-word shingles have a Jaccard similarity of 0.8 or more."""
    return ngram_join(_documents(spark, base), n=5, threshold=0.8)


def _held_out(key: str = "doc_id"):
    return F.crc32(F.col(key).cast("string")) % 5 == 1


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of each document under a model of four fifths of them;
    the others, chosen by a hash of their id, are held out."""
    scored = score_texts(_documents(spark, base), ~_held_out())
    return scored.select("doc_id", _held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def training_order(spark: SparkSession, base: str) -> DataFrame:
    """Place of each document in a training order that mixes the sources."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices of each document: how many short standard phrases, where
    the first and last stand, and the labels found."""
    found = find_licenses(_documents(spark, base))
    standard = F.filter("licenses", lambda x: x["base"])

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda x: x["label"]))), ",")

    starts = F.transform(standard, lambda x: x["start"])
    return found.select(
        "doc_id", "n_words", F.size(standard).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(standard).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["score"])), F.lit(0.0)).alias("score"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Number and places of personal data in each document."""
    found = find_personal_data(_documents(spark, base))
    kinds = ("email", "ip", "card", "phone")

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, kinds),
        F.sha2(places(F.filter("spans", lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint of each document and of its edited text, with how alike the two
    are, the first line that differs, and how alike the document and the next one are.

    ``docs`` has ``doc_id`` and the texts ``text``, ``edited`` and ``next_text``. NULL
    counts as empty, and empty texts are equal. Every row gives one row."""
    names = ("text", "edited", "next_text")
    own, edited, after = (F.col(f"_{name}") for name in names)
    trees = docs.withColumns({f"_{name}": merkle_tree(name) for name in names})
    return trees.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"), fingerprint(own).alias("fingerprint"),
        fingerprint(edited).alias("edited_fingerprint"), likeness(own, edited).alias("near_edited"),
        likeness(own, after).alias("near_next"), first_change(own, edited).cast("long").alias("first_changed_line"))


def repaired_conversations(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """What repairing the order of speakers does to each conversation of ``rows``
    (``conv_id``, ``turn``, ``role``, ``text``): its faults, the edits and a digest of the result.
    ``conversations`` lists the ids to report on; one without rows has no faults."""
    found = repair_report(repair_conversations(rows))
    joined = conversations.join(found, F.col("conv_id").eqNullSafe(F.col("conversation")), "left")
    return joined.select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def benchmark_sources(spark: SparkSession, base: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, to see where its
    text may stem from."""
    return rank_documents(_documents(spark, base), read_table(spark, base, "benchmark"), k=20)
