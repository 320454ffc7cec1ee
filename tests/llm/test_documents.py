"""Document jobs against brute force on small awkward tables."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import (
    decontamination, line_dedup, near_duplicates, packing, quality, repeated_passages, sharding,
)
from tests.llm.conftest import SCHEMA, words


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_match_all_pairs(odd_docs, odd_texts):
    sets = [shingles(t) for _, t in odd_texts]
    group = {i: i for i, _ in odd_texts if i is not None}
    for _ in odd_texts:
        for (a, _), x in zip(odd_texts, sets):
            for (b, _), y in zip(odd_texts, sets):
                if a and b and x and 100 * len(x & y) >= 85 * len(x | y) and a != 12 and b != 12:
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicates(odd_docs).collect()
    assert len(got) == len(odd_texts)
    assert sorted(r["n_shingles"] for r in got) == sorted(map(len, sets))
    for row in got:
        assert row["component_id"] == (group[row["doc_id"]] if row["doc_id"] else None)
        assert row["kept"] == (row["doc_id"] == row["component_id"])


def test_texts_that_share_a_long_passage_link_by_their_own_similarity(spark):
    shared, rng = words(20, 204), random.Random(3)
    texts = [" ".join(shared + words(1000 + i, rng.randint(4, 59))) for i in range(400)]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if 100 * len(x & y) >= 85 * len(x | y) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == dict(enumerate(group))


def test_one_of_each_group_stays_with_its_columns(odd_docs):
    kept = near_duplicates.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert ids[1] == 1 and ids[2] == ids[3] == ids[10] == 0 and ids[4] == 1 and ids[12] == 2


def test_training_text_drops_copies_from_four_fifths_on(spark):
    text = words(30, 104)
    near = text[:50] + ["new"] + text[51:70] + ["new"] + text[71:]
    assert 80 <= 100 * len(shingles(" ".join(text)) & shingles(" ".join(near))) / 110 < 85
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(near))], "doc_id long, text string")
    assert [r["doc_id"] for r in near_duplicates.drop_near_duplicates(docs).collect()] == [1]
    assert near_duplicates.drop_near_duplicates(docs, 85).count() == 2


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert line_dedup.shorten_documents(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert sharding.shuffle_into_shards(none).count() == 0
    assert decontamination.benchmark_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_leaked_items_are_found_inside_long_documents(spark, odd_docs):
    long_text = words(5, 30_000)
    items = spark.createDataFrame(
        [(1, " ".join(long_text[20_000:20_040])), (2, " ".join(words(9, 40))), (3, None), (4, ""),
         (5, "three short words"), (6, " ".join(words(1, 200)[50:80]).upper())], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_leaks(odd_docs, items).collect()}
    assert got == {(11, 1), (9, 5), (10, 5), (1, 6), (2, 6), (3, 6), (None, 6)}


def test_leak_index_takes_a_bit_for_each_place():
    index = decontamination.ItemIndex([(i, " ".join(f"w{i}x{j}" for j in range(8 << i))) for i in range(3)])
    assert len(index.tables) == 3
    assert sum(mask.nbytes for tables in index.tables.values() for *_, mask in tables) < 100e6


def test_leaking_rows_go_whatever_their_id(spark):
    item, clean = " ".join(words(40, 30)), " ".join(words(41, 30))
    docs = spark.createDataFrame([(None, item), (None, clean), (1, item), (1, clean), (2, None)], "doc_id long, text string")
    kept = decontamination.drop_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(None, clean), (1, clean), (2, None)])


def without_repeats(rows: list[tuple[int | None, str | None]]) -> Counter:
    texts = [(i if i is not None else 2**62, (t or "").encode()) for i, t in rows]
    first: dict[bytes, int] = {}
    for i, data in texts:
        for p in range(len(data) - 49):
            first[data[p:p + 50]] = min(first.get(data[p:p + 50], i), i)
    want = Counter()
    for i, data in texts:
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if first[data[p:p + 50]] < i:
                gone[p:p + 50] = True
        want[i % 2**62, bytes(np.frombuffer(data, np.uint8)[~gone])] += 1
    return want


def left_over(docs) -> Counter:
    return Counter((r["doc_id"] or 0, bytes(r["rest"])) for r in repeated_passages.remove_repeats(docs).collect())


def test_repeated_passages_match_a_scan_of_all_strings(odd_docs, odd_texts):
    assert left_over(odd_docs) == without_repeats(odd_texts)


def test_periodic_passages_go_whole(spark):
    texts = [(1, "start" + " the" * 250 + " end"), (2, "other" + " the" * 250 + " end"), (3, "e the" * 90),
             (4, "he" + " the" * 400), (5, "-" * 700), (6, "x" + "-" * 1000 + "y"), (7, "--" + " the" * 100 + "-" * 300)]
    assert left_over(spark.createDataFrame(texts, "doc_id long, text string")) == without_repeats(texts)


def test_lines_one_word_apart_go(spark):
    line = "one two three four five six seven eight nine"
    docs = spark.createDataFrame([
        (1, f"{line}\nshort line\n\nonly here"), (2, f"{line}\nshort lane"),
        (3, line.replace("four", "4")), (4, line + " ten"), (5, line.replace(" two", "")),
        (6, line.replace("one", "1").replace("nine", "9")), (7, None), (8, ""), (9, "\n\nshort line")],
        "doc_id long, text string")
    found = line_dedup.drop_repeated_lines(docs).select(
        "doc.doc_id", line_dedup.without_lines(F.col("doc.text"), F.col("removed")).alias("text"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {
        1: f"{line}\nshort line\n\nonly here", 2: "short lane", 3: "", 4: "", 5: "",
        6: line.replace("one", "1").replace("nine", "9"), 7: None, 8: "", 9: "\n"}
    assert {r["doc_id"] for r in line_dedup.shorten_documents(docs).collect()} == {1, 2, 6}


def test_lines_with_repeated_or_reordered_words_find_their_near_copy(spark):
    long = words(6, 150)
    lines = ["p p q q z z d e", "x x y y z z d e", "x x y y z z d f",
             "b a c d e f g h i", "a b c d e f g h i", "a b c d e f g h i j",
             " ".join(long), " ".join(long[:100] + long[101:]), " ".join(long[:70] + ["new"] + long[70:])]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = line_dedup.drop_repeated_lines(docs).where("removed IS NOT NULL").select("doc.doc_id").collect()
    assert {r["doc_id"] for r in found} == {2, 5, 7, 8}


def test_shards_are_exact_and_keep_every_row(odd_docs, odd_texts):
    rows = sharding.shuffle_into_shards(odd_docs.repartition(3), 5).select("doc.*", "place.*").collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter(odd_texts)
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    assert sorted(map(len, slots.values())) == [3, 3, 3, 3, 4]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_large_draws_keep_totals():
    counts = [3 * 10**9, 10**9, 0, 5]
    matrix = sharding.communication_matrix(counts, 8, 0)
    assert matrix.sum(axis=1).tolist() == counts
    assert np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0


def test_draws_follow_the_hypergeometric_law():
    rng, counts = np.random.default_rng(1), np.array([700, 200, 100])
    drawn = np.array([sharding._draw(counts, 400, rng) for _ in range(4000)])
    share = counts / 1000
    assert (drawn.sum(axis=1) == 400).all() and (drawn <= counts).all()
    assert np.allclose(drawn.mean(axis=0), 400 * share, atol=0.5)
    assert np.allclose(drawn.var(axis=0), 400 * share * (1 - share) * 600 / 999, rtol=0.1)


def test_without_ratings_all_readable_documents_stay(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.select_good(odd_docs, labels).where("rating IS NULL").count() == 12
    assert quality.select_good(spark.createDataFrame([], SCHEMA), labels).count() == 0


def test_packed_pieces_give_back_all_tokens(odd_docs, odd_texts):
    from tokenizers import Tokenizer
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    description = packing.tokenizer_json()
    coder = Tokenizer.from_str(description)
    want = Counter((i, zlib.crc32(np.array(coder.encode(t or "", add_special_tokens=False).ids + [1],
                                           "<u4").tobytes())) for i, t in odd_texts)
    pieces = packing.pack_documents(odd_docs, description, 512).orderBy("sequence_id", "offset").collect()
    got, held, end = Counter(), b"", 0
    for p in pieces:
        assert p["sequence_id"] * 512 + p["offset"] == end and len(p["ids"]) == 4 * p["length"]
        end += p["length"]
        held += bytes(p["ids"])
        if p["start"] + p["length"] == p["doc_tokens"]:
            got[p["doc_id"], zlib.crc32(held)] += 1
            held = b""
    assert got == want


def test_quality_model_orders_held_out_documents(spark):
    known = words(0, 300)

    def text(i: int) -> str:
        body = random.Random(i).choices(known, k=60)
        return " ".join(body + ["vile"] if i % 3 == 0 else [w + "###" for w in body] if i % 3 == 1 else body)
    docs = spark.createDataFrame([*((i, text(i)) for i in range(900)), (901, None), (902, " ")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 1), int(i % 3 == 0)) for i in range(600)] + [(601, None, 0)],
                                   "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in quality.select_good(docs, labels).collect()}
    right = sum((i in kept) == (i % 3 == 2) for i in range(600, 900))
    assert right >= 270 and not kept & {901, 902}
