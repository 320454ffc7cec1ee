"""Token alignment against a plain scan of every text's token ends."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from riskloom.llm import token_alignment
from tests.llm.conftest import SCHEMA

AWKWARD = ["x ", " ", "  ", "two  spaces   here", "tab\there \n next\r\n", "café à la française",
           "no break 　 wide  em  space", "a▁b", "a ▁ b", "<|endoftext|> </s> <s> <0x0A>",
           "日本語の文 \U0001f600 \U0001f468‍\U0001f469‍\U0001f467!", "It's we'll  'tis", "\x00nul \x1f unit \x85 next",
           "UPPER upper Upper", "1234567890 12 3,456.789", " leading", "trailing \n ", "é ﬁ ½"]


@pytest.fixture(scope="module")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return token_alignment.read_tokenizers()


def scanned(texts, byte_level_json, piece_model):
    """Per text: A ids and B ids of each group, found by walking through both lists of ends."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel
    a = Tokenizer.from_str(byte_level_json)
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=piece_model)
    letters = {c: i for c, i in token_alignment._byte_values().items()}
    assert ByteLevel().decode([next(c for c, i in letters.items() if i == 65)]) == "A"
    out = []
    for text in texts:
        whole, groups = (" " + (text or "")).encode(), []
        a_ids = a.encode(whole.decode(), add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_parts = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in b_ids]
        if text and b"".join(a_parts) == whole == b"".join(b_parts):
            ends = [defaultdict(int), defaultdict(int)]
            for parts, found in zip((a_parts, b_parts), ends):
                at = 0
                for k, part in enumerate(parts):
                    at += len(part)
                    found[at] = k + 1
            last = (0, 0)
            for end in sorted(ends[0].keys() & ends[1].keys()):
                now = ends[0][end], ends[1][end]
                groups.append((a_ids[last[0]:now[0]], b_ids[last[1]:now[1]]))
                last = now
        out.append(groups)
    return out


def test_groups_links_and_counts_match_a_plain_scan(spark, odd_texts, tokenizers):
    rows = [*odd_texts, *((100 + i, t) for i, t in enumerate(AWKWARD))]
    wanted = scanned([t for _, t in rows], *tokenizers)
    count = Counter((a[-1], b[-1]) for groups in wanted for a, b in groups)
    highest = defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    expected = Counter()
    for (doc_id, _), groups in zip(rows, wanted):
        links = [(a[-1], b[-1]) for a, b in groups]
        expected[(doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups),
                  sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links),
                  ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups))] += 1
    docs = spark.createDataFrame([(i, t, None, "s", 0, "k") for i, t in rows], SCHEMA).repartition(3)
    for sent_pairs in (10**6, 0):
        found = token_alignment.align_tokenizers(docs, *tokenizers, sent_pairs=sent_pairs)
        assert Counter(tuple(r) for r in found.collect()) == expected
    assert sum(1 for groups in wanted if not groups) == 5  # null twice, empty, and two texts with a changed character


def test_overlapping_tokens_share_a_group():
    import numpy as np
    a, b = token_alignment.token_groups(*map(np.array, ([0, 2, 4, 7], [2, 4, 7, 8], [0, 3, 4], [3, 4, 8])))
    assert a.tolist() == [0, 0, 1, 1] and b.tolist() == [0, 0, 1]


def test_an_empty_table_has_no_alignments(spark, tokenizers):
    assert token_alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), *tokenizers).count() == 0
