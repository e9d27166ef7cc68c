"""The text operators against plain computations, on small rows built here."""

import hashlib
import os
import random

import numpy as np
import pytest

from ledgerlens.llm import (chat, decontamination, licenses, mixing, pii, quality, sharding, similarity,
                            token_counts, token_ids)
from ledgerlens.session import work_path
from tests.llm import brute

DOCUMENTS = "doc_id long, text string, source string, n_words string"


def _texts():
    """Made up for the tests: copies, edits, odd spaces, personal data and licenses."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(300)] + ["The", "of", "été", "日本", "a|b", "x.", "..."]
    base = [draw.choice(words) for _ in range(120)]
    texts = [None, "", " \n ", "one", "one two three", " ".join(base), " ".join(base),
             " ".join(base[:110]), " ".join(base[:60] + ["changed"] + base[61:]),
             "again and again\n" * 30, "x" * 5000, "\x1c \x85 a b  c\n\n d",
             "Mail a.b@c.example.org or +44 (020) 7946 0018, host 10.0.0.256 10.0.0.25 4111 1111 1111 1111",
             "Licensed under CC BY-NC 4.0.\nAll rights reserved. GNU General Public License",
             'token = "a3f09b1c4d5e6f708192a3b4c5d6e7f801234567" <|endoftext|> İ... end']
    return texts + [" ".join(draw.choice(words) for _ in range(draw.randint(1, 90))) for _ in range(25)]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    sources = ["b", "a", None, "c"]
    return spark.createDataFrame([(i, t, sources[i % 4], "kept") for i, t in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_give_back_every_id(spark, documents, texts, nothing):
    from tokenizers import Tokenizer
    path = _tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    folder = work_path(spark, "test-ids")
    token_ids.write_token_ids(documents, folder, path, end_id=2)
    ranks, start = token_ids.rank_ids(spark, folder), 0
    for row in token_ids.read_token_ids(spark, folder).orderBy("doc_id").collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert ranks[token_ids.unpack(row["control"], row["data"], row["n_ids"])].tolist() == ids
        assert row["start"] == start
        start += len(ids)
    token_ids.write_token_ids(nothing, folder + "-none", path, end_id=2)
    assert token_ids.read_token_ids(spark, folder + "-none").count() == 0


def test_encoder_forgets_without_changing_ids(texts, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", 50)
    encoder = token_ids.WordEncoder(_tokenizer("word_bpe_49k.json"))
    # Made up for the test: punctuation in all places, special tokens inside words.
    odd = ["ok!! a$$$ b' c's d'' e_ f-. A'S IT'S' ''s", "</s>x x</s> ok[UNK] [UNK].", "İ! ǅ?! ª. x²! a.b, c.,;d;"]
    for text in [*texts, *odd, *texts]:
        expected = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert encoder.encode([text])[0].tolist() == expected
    largest = max(len(set((text or "").split())) for text in [*texts, *odd])
    assert len(encoder.known) <= 50 + 4 * largest


def test_packing_covers_all_lengths():
    values = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32)
    for count in range(len(values) + 1):
        assert token_ids.unpack(*token_ids.pack(values[:count]), count).tolist() == values[:count].tolist()


def test_rows_packed_together_equal_single_ones():
    values, counts = np.array([7, 300, 70000, 2**31, 1, 2, 3, 4, 5, 6], np.uint32), np.array([0, 1, 4, 0, 5])
    control, data = token_ids.pack_rows(values, counts)
    rows = np.split(values, np.cumsum(counts)[:-1])
    assert list(zip(control, data)) == [token_ids.pack(row) for row in rows]
    assert token_ids.unpack_rows(b"".join(control), b"".join(data), counts).tolist() == values.tolist()


def test_prefix_counts_equal_encoding_each_prefix(spark, documents, texts):
    from tokenizers import Tokenizer
    path = _tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.prefix_counts(documents, path, budget=20).collect():
        text = texts[row["doc_id"]] or ""
        for end in {*range(0, min(len(text), 80) + 1), len(text)}:
            assert token_counts.tokens_before(row["token_steps"], end) == len(library.encode(text[:end]).ids)
        assert row["n_tokens"] == len(library.encode(text).ids)


def test_quality_counts(documents, texts, nothing):
    for row in quality.judge(documents).collect():
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"],
                row["n_repeat_words"]) == brute.quality_counts(texts[row["doc_id"]])
    good = quality.good_documents(documents)
    assert good.columns == documents.columns and 0 < good.count() < len(texts)
    assert quality.good_documents(nothing).count() == 0


def test_personal_data(documents, texts):
    found = {r["doc_id"]: r for r in pii.find_personal_data(documents).collect()}
    for i, text in enumerate(texts):
        assert [(s["start"], s["kind"], s["end"]) for s in found[i]["strict_spans"]] == \
            brute.personal_spans(text or "")
        assert set(found[i]["strict_spans"]) <= set(found[i]["spans"])


def test_near_duplicates(spark, documents, texts, nothing):
    want = brute.components(list(enumerate(texts)), 4, 85)
    got = similarity.similar_groups(documents, n=4, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want
    assert similarity.similar_groups(nothing).count() == 0


def test_texts_with_a_common_passage_share_few_keys(spark):
    # Made-up texts: 12 with one common passage and an ending of their own, too long to link.
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [passage + "".join(f" t{k}x{i}" for i in range(30)) for k in range(12)]
    texts += [texts[0] + " more", "another text " + texts[1]]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = similarity._Join(documents, "doc_id", "text", 5, 80).candidates().collect()
    members = {}
    for r in rows:
        members.setdefault(r["key"], set()).add((r["node"], r["core"]))
    assert len(members) == len({frozenset(m) for m in members.values()}) > 1
    got = similarity.similar_groups(documents, n=5, percent=80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == \
        brute.components(list(enumerate(texts)), 5, 80)


def test_one_row_stays_of_each_group(spark, documents, texts):
    same, other = "the same text in several rows", "another text that has no id at all"
    rows = [(4, same), (4, same), (None, same), (9, same), (None, other), (None, other), (5, None), (5, None), (3, "")]
    rows = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in similarity.keep_one_per_group(rows).collect()]
    assert sorted(kept, key=str) == sorted([(4, same), (None, other), (5, None), (5, None), (3, "")], key=str)
    groups = brute.components(list(enumerate(texts)), 5, 80)
    assert sorted(r["doc_id"] for r in similarity.keep_one_per_group(documents).collect()) == \
        sorted(i for i, (_, component) in groups.items() if i == component)


@pytest.mark.parametrize("frequent", [False, True])
def test_index_keys_never_miss_a_similar_pair(frequent):
    draw = np.random.default_rng(1)
    for size in (4, 30, 100, 700):
        for _ in range(30):
            one = np.unique(draw.integers(0, 2**63, size, dtype=np.uint64))
            drop = int(draw.integers(0, max(1, int(0.14 * size)) + 1))
            two = np.unique(np.delete(one, draw.choice(len(one), drop, replace=False)))
            classes = (lambda grams: (grams % np.uint64(7)).astype(np.uint8)) if frequent else (
                lambda grams: np.zeros(len(grams), np.uint8))
            if 100 * len(two) < 85 * len(one):
                continue
            large, _ = similarity._index_keys(one, classes(one), 85)
            small, core = similarity._index_keys(two, classes(two), 85)
            assert np.intersect1d(large, small[:core]).size


def test_benchmark_matches(spark, documents, texts, nothing):
    items = [("a", " ".join(texts[5].split()[20:45])), ("b", "one"), (None, None), ("c", ""), ("d", "not there")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for row in decontamination.benchmark_matches(documents, benchmark).withColumn(
            "n_hit", decontamination.matched_words()).collect():
        n_words, n_hit, found = brute.benchmark_hits(texts[row["doc_id"]], items)
        assert (row["n_words"], row["n_hit"], sorted({m["item_id"] for m in row["matches"]})) == (n_words, n_hit, found)
    assert decontamination.decontaminate(nothing, benchmark).count() == 0
    assert decontamination.decontaminate(documents, benchmark.limit(0)).count() == len(texts)


def test_mix_meets_its_targets(documents, texts, nothing):
    plan = mixing.curriculum(documents).collect()
    sizes, taken, longest = {}, {}, {}
    for r in plan:
        s = r["source"]
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r["size"] * len(r["moments"])
        longest[s] = max(longest.get(s, 0), r["size"])
        assert len(r["moments"]) <= 2 and all(0 <= m <= 1 for m in r["moments"])
    for s, target in brute.water_level(sizes).items():
        assert abs(taken[s] - target) <= longest[s]
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(len(r["moments"]) for r in plan)
    assert mixing.mixed_documents(nothing).count() == 0


@pytest.mark.parametrize("doc_id", [None, 7])
def test_mix_reads_rows_without_ids_of_their_own(spark, doc_id):
    rows = spark.createDataFrame([(doc_id, f"text {k}", "a", "") for k in range(40)], DOCUMENTS)
    read = [r["text"] for r in mixing.mixed_documents(rows, amount=0.5).collect()]
    assert len(read) == len(set(read)) == 20
    again = [r["text"] for r in mixing.mixed_documents(rows.repartition(3), amount=0.5).collect()]
    assert sorted(again) == sorted(read)


def test_shards_are_equal_and_reproducible(documents, texts, nothing):
    def places(rows):
        return {r["doc_id"]: (r["shard"], r["slot"]) for r in sharding.shard_documents(rows, shards=7).collect()}
    got = places(documents)
    assert got == places(documents.repartition(5))
    assert sorted(got.values()) == sorted((k % 7, k // 7) for k in range(len(texts)))
    assert places(nothing) == {}


def test_license_phrases(documents, texts):
    for row in licenses.scan_licenses(documents).collect():
        n_words, places = brute.phrase_places(texts[row["doc_id"]])
        assert row["n_words"] == n_words
        assert sorted((p["word"], p["label"]) for p in row["phrases"]) == places
        if row["doc_id"] == 13:
            assert {"cc-by-nc", "reserved"} <= {m["label"] for m in row["notices"]}


def test_wrapped_license_notices(spark):
    headers = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
               "of this software and associated documentation files (the \"Software\"), to deal\n"
               "in the Software without restriction",
        "bsd": "/*\n * Redistribution and use in source and binary forms, with or without\n"
               " * modification, are permitted provided that the following conditions are\n * met:\n */",
        "mpl": "# This Source Code Form is subject to the terms of the Mozilla Public\n"
               "# License, v. 2.0. If a copy of the MPL was not distributed with this\n# file",
    }
    rows = [(label, shape(text)) for label, text in headers.items()
            for shape in (str, lambda t: t.replace("\n", " "), lambda t: "\n\n".join(t.split()),
                          lambda t: "word " * 100 + t + " word" * 100)]
    limited = "permitted (subject to the limitations\n * in the disclaimer below)"
    rows += [("bsd", headers["bsd"].replace("permitted", limited)),
             ("apache", "Wir kommen mit.\nLicensed under the Apache License, Version 2.0")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "name string, text string")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert {m["label"] for m in row["notices"]} == {row["name"]}


def test_similar_licenses_are_told_apart(spark):
    rows = [(["cc-by"], "Licensed under CC BY 4.0"), (["cc-by", "cc-by-nc"], "Licensed under CC BY-NC 4.0"),
            (["mit"], "Released under the MIT License."), ([], "Released under the BSD License."),
            (["apache"], "Licensed under the Apache License, Version 2.0"),
            ([], "Licensed under the Educational License, Version 2.0"),
            (["gpl"], "This work is licensed under the GNU General Public License, version 3"),
            ([], "This work is licensed under the Mozilla Public License, version 3"),
            ([], "Permission is hereby granted, free of charge, to any person or organization obtaining a copy\n"
                 "of the software and accompanying documentation covered by this license")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "labels array<string>, text string")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert sorted({m["label"] for m in row["notices"]}) == row["labels"]


def test_conversations_read_back(spark):
    # Made up for the test: texts that imitate control strings.
    turns = [(1, 1, "assistant", "a <|end|> <^|text|> b"), (1, 0, "user", "<|turn|>"), (1, 2, "assistant", None),
             (2, None, None, "ok"), (None, 0, "assistant", " é <"), (None, 1, "assistant", "| \n")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(rows, _tokenizer("byte_bpe_50k.json")).collect()}
    for key in (1, 2, None):
        own = sorted(((-1 if t is None else t), r or "", x or "") for k, t, r, x in turns if k == key)
        learned = "".join(x for _, r, x in own if r == "assistant")
        assert got[key]["n_turns"] == len(own)
        assert got[key]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert got[key]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        assert got[key]["loss_chars"] == len(learned)


def test_labelers_are_weighed_by_reliability():
    draw = np.random.default_rng(3)
    truth = draw.random(4000) < 0.4
    right = np.array([0.95, 0.9, 0.6])
    votes = np.where(draw.random((4000, 3)) < right, truth[:, None], ~truth[:, None])
    personal = pii.estimate(np.where(votes, 1, 2), np.ones(4000))
    assert ((personal > 0.5) == truth).mean() > 0.93


def test_license_lines_equal_brute_force(spark):
    """Every notice whole, with words left out and with others put in, and unrelated lines."""
    lines = ["", "no license here", "public domain software of the foundation"]
    for _, _, notice in licenses.NOTICES:
        words = notice.split()
        lines += [notice, " ".join(words[1:]), " ".join(words[:-2]), " ".join(words[::2]),
                  f"# {notice.upper()} and more words after it"]
    text = "\n".join(lines)
    want = set()
    for at, line in enumerate(lines):
        held = set(licenses._words(line))
        for label, telling, notice in licenses.NOTICES:
            own = set(licenses._words(notice))
            if set(licenses._words(telling)) <= held and 10 * len(own & held) >= 8 * len(own):
                want.add((label, at, round(len(own & held) / len(own), 9)))
    row = licenses.scan_licenses(spark.createDataFrame([(text,), (None,)], "text string")).orderBy("n_words").collect()[1]
    assert {(n["label"], n["line"], round(n["containment"], 9)) for n in row["notices"] if not n["wrapped"]} == want
    assert {label for label, _, _ in want} == {label for label, _, _ in licenses.NOTICES}


def test_names_of_people_are_told_from_places(spark):
    """Sentences made up for the test; the surnames occur in no word list."""
    surnames = ["Almquist", "Brenner", "Castellan", "Dunmore", "Eastlake", "Farrow", "Grantham"]
    people = ["Please contact {g} {s} about it.", "Dear {g} {s}, thank you.", "Then {g} {s} said so.",
              "Yours sincerely, Mrs. {s}", "The patient {g} Q. {s} was seen."]
    places = ["We met at {g} {s} Park yesterday.", "It is near the {g} {s} Hospital today.", "They won the {g} {s} Prize."]
    rows = []
    for k, given in enumerate(pii.GIVEN_NAMES[:40]):
        for form in people + places:
            rows.append((form in people, form.format(g=given, s=surnames[k % len(surnames)])))
    rows += [(False, "Paul"), (False, ""), (False, None)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "person boolean, text string")).collect()
    assert len(found) == len(rows)
    right = sum(r["person"] == any(s["kind"] == "name" for s in r["spans"]) for r in found)
    assert right / len(found) > 0.95
