"""Special strings, clashing column names and the order of training shards."""

import os

import numpy as np

from ledgerlens.llm import decontamination, sharding, token_counts


def test_many_special_strings_in_one_text(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    # Made up for the test: special strings alone, in a row and between words.
    texts = ["<|endoftext|>" * 3000, "a <|endoftext|>b" * 2000, "<|endoftext|", " <|endoftext|> x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in token_counts.prefix_counts(rows, path).collect():
        text = texts[row["doc_id"]]
        assert row["n_tokens"] == len(library.encode(text).ids)
        for end in (1, 12, 13, 14, 29):
            assert token_counts.tokens_before(row["token_steps"], end) == len(library.encode(text[:end]).ids)


def test_decontamination_leaves_columns_of_any_name(spark):
    rows = [(1, "a b c", 77, "mine", "x"), (2, "one two three four", 78, "yours", "y"), (3, None, None, None, None)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, n_words int, matches string, column_1 string")
    benchmark = spark.createDataFrame([("i", "two three")], "item_id string, text string")
    kept = decontamination.decontaminate(rows, benchmark)
    assert kept.schema == rows.schema
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a b c", 77, "mine", "x"), (3, None, None, None, None)]


def test_benchmark_is_searched_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "TEST_BLOCK_BYTES", 10)
    rows = spark.createDataFrame([(k, f"word{k} is here") for k in range(9)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(str(k), f"word{k} is") for k in range(0, 9, 2)], "item_id string, text string")
    found = decontamination.benchmark_matches(rows, benchmark).collect()
    assert {r["doc_id"]: [m["item_id"] for m in r["matches"]] for r in found} == \
        {k: [str(k)] if k % 2 == 0 else [] for k in range(9)}


def test_shuffling_within_stretches_keeps_their_order(spark):
    rows = spark.createDataFrame([(k, None) for k in range(1003)], "doc_id long, shard string")
    placed = sharding.shard_documents(rows, shards=4, stretches=10).toPandas()
    place = (placed["slot"] * 4 + placed["shard"]).to_numpy()
    assert sorted(place) == list(range(1003))
    assert (place // 104 == placed["doc_id"] // 104).all()
    assert not np.array_equal(place, placed["doc_id"])
