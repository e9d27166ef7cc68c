"""Ready-to-run jobs over the text tables of a data folder.

Each takes the session and the folder and runs one operator of this package, with
production settings, over a whole table. Tokenizer files are looked up in the
folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (decontamination, hard_negatives, licenses, mixing, pii, quality, secrets,
                            sharding, similarity, token_counts, token_ids, whitening)
from ledgerlens.llm.words import text_blocks
from ledgerlens.session import work_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents as binary files, read them back, and
    give each document's place, length and checksum there."""
    import zlib
    folder = work_path(spark, "token-ids")
    token_ids.write_token_ids(_table(spark, sf_dir, "documents"), folder,
                              tokenizer_file("word_bpe_49k.json"), end_id=2)
    ranks = spark.sparkContext.broadcast(token_ids.rank_ids(spark, folder))

    def checksum(batches):
        for block in (block for batch in batches for block in text_blocks(batch, "data")):
            counts = np.asarray(block.column("n_ids"))
            control, data = (b"".join(block.column(c).to_pylist()) for c in ("control", "data"))
            ids = ranks.value[token_ids.unpack_rows(control, data, counts)].astype("<u4")
            ends = np.cumsum(counts).tolist()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.column("doc_id"), "start": block.column("start"),
                "n_tokens": block.column("n_ids"), "ids_crc32": pa.array(sums, pa.int64())})

    return token_ids.read_token_ids(spark, folder).mapInArrow(
        checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, and when it is read first."""
    plan = mixing.curriculum(_table(spark, sf_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.size("moments")).alias("taken"),
                       F.array_min("moments").alias("first_moment"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of all documents and whether the rules keep them."""
    judged = quality.judge(_table(spark, sf_dir, "documents"))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"),
                         (~base_failed & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data found in each document: counts by kind and all spans."""
    found = pii.find_personal_data(_table(spark, sf_dir, "documents").select("doc_id", "text"))

    def number(kind: str):
        return F.size(F.filter("strict_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[number(k) for k in ("email", "ip", "card", "phone")],
                        F.sha2(pii.span_list("strict_spans"), 256).alias("base_sha256"),
                        pii.span_list("spans").alias("spans"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles overlap by 85 percent."""
    return similarity.similar_groups(_table(spark, sf_dir, "documents"), n=4, percent=85)


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices of each document, as labels with a score."""
    found = licenses.scan_licenses(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    base, more = F.col("phrases.label"), F.col("notices.label")
    score = F.coalesce(F.array_max("notices.containment"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, more)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(score).alias("score"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and how much of it fits 512 tokens."""
    documents = _table(spark, sf_dir, "documents").withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = token_counts.prefix_counts(documents, tokenizer_file("byte_bpe_50k.json"),
                                         budget=512, keep=["doc_id", "n_bytes"])
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"),
                          "fitting_chars")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle of 16 shards."""
    content = F.coalesce(F.col("text"), F.lit(""))
    documents = _table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"))
    return sharding.shard_documents(documents, shards=16, order=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verbatim matches of at least 10 words between documents and the benchmark."""
    found = decontamination.benchmark_matches(_table(spark, sf_dir, "documents"),
                                              _table(spark, sf_dir, "benchmark"), keep=["doc_id"])
    items = F.array_sort(F.array_distinct(F.array_compact("matches.item_id")))
    n_hit = decontamination.matched_words()
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size("matches") > 0).alias("contaminated"),
                        F.array_max("matches.n_words").alias("longest_match"))


def mined_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three hardest negatives for each of the five nearest positives of every
    50th vector. Every 7th label is moved on by one, which makes labels that disagree
    with their neighbourhood."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(_table(spark, sf_dir, "embeddings").withColumn("label", moved))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets found in each document: counts by kind and all spans."""
    found = secrets.scan_versions(_table(spark, sf_dir, "documents").select("doc_id", "text"),
                                  work_path(spark, "secret-ledger"))
    kinds = ("assign", "access", "hex")

    def number(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[number(k) for k in kinds],
        F.sha2(pii.span_list(F.filter("secrets", lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"),
        pii.span_list("secrets").alias("spans"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first four whitened coordinates of every vector, a row for each."""
    found = whitening.whiten(_table(spark, sf_dir, "embeddings").select("vec_id", "embedding"), components=4)
    return found.select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "n", "deviation", "explained",
                        "identity_error").select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), "n",
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get("explained", F.col("at")).alias("explained"), "identity_error")
