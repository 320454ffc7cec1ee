"""Personal data against plain pattern searches; all data here is made up for the test."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from riskloom.llm import personal_data
from tests.llm.conftest import SCHEMA

TEXTS = [
    "write to ann.lee+x@mail.example.com, or a@b.c_d@e.f.g; not a@b nor @x.y; x@y.z.", "😀 é ann@x.org 😀 bob@x.org",
    "hosts 10.0.0.1 and 256.1.1.1 and 001.002.003.0255, 1.2.3.4.5.6.7.8 1.2.3", "4111111111111111 4111111111111112",
    "4111 1111 1111 1111, 4111-1111-1111-1111; 4111  1111 1111 1111", "5500005555555559 4111111111111111", "7 77 7-7",
    "+1 (830) 555-5433 and +49.30.1234567 or +12 and +1 23 +44 20 7946 0958-", "+1234567 +123456789012345678", "+" * 50 + "1 2",
    "call 830-555-5433 now", "order 830-555-5433 now", "iban GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32.",
    "my ssn: 078-05-1120", "part 078-05-1120", 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" x',
    'colour = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" x', "order 4111111111111111 4111111111111111",
]


def luhn(number: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def searched(text: str | None) -> list[str]:
    """Certain finds by searches that scan each text from every place."""
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(n := re.sub("[^0-9]", "", m)) <= 19 and luhn(n)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, right in rules
            for m in re.finditer(pattern, text or "") if right(m[0])]


def found(spark, texts, column):
    docs = spark.createDataFrame([(i, t, None, "s", 0, "k") for i, t in texts], SCHEMA)
    listed = F.transform(column, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"]))
    rows = personal_data.find_personal_data(docs).select("doc_id", listed.alias("finds")).collect()
    return [(r["doc_id"], tuple(r["finds"])) for r in rows]


def test_certain_finds_match_a_plain_search(spark, odd_texts):
    texts = [*odd_texts, *((100 + i, t) for i, t in enumerate(TEXTS)), (200, " ".join(TEXTS * 60)), (201, "".join(TEXTS))]
    assert Counter(found(spark, texts, "certain")) == Counter((i, tuple(searched(t))) for i, t in texts)


def test_checksums_and_nearby_words_decide_what_is_added(spark):
    added = {TEXTS[i]: set(f) - set(searched(TEXTS[i])) for i, f in found(spark, list(enumerate(TEXTS)), "finds")}
    assert {text: finds for text, finds in added.items() if finds} == {
        "4111111111111111 4111111111111112": {"card:0:16"},
        "5500005555555559 4111111111111111": {"card:0:16", "card:17:33"},
        "call 830-555-5433 now": {"phone:5:17"},
        "iban GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32.": {"iban:5:32"},
        "my ssn: 078-05-1120": {"national_id:8:19"},
        'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" x': {"secret:9:49"},
        "order 4111111111111111 4111111111111111": {"card:23:39"},
    }


def test_long_runs_are_searched_in_linear_time(spark):
    texts = [(1, "a" * 300_000), (2, "1" * 300_000), (3, "1 " * 150_000), (4, "+1" + " " * 300_000), (5, "a.b@c.de " * 20_000)]
    got = dict(found(spark, texts, "certain"))
    assert [len(got[i]) for i in range(1, 6)] == [0, 0, 0, 0, 20_000]
    assert got[5][-1] == "email:179991:179999"


def test_an_empty_table_has_no_finds(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
