"""Allow and block rules for URLs, looked up in a memory-mapped sorted digest array.

The rules' 64-bit xxhash keys lie sorted in one file beside the rules themselves.
Spark copies the file to every executor, whose tasks share one mapping of it, so a
list of many millions of rules costs a task no memory of its own. A URL is probed
with every host suffix and path prefix a rule may have; a key that is found counts
only if the stored rule is equal, so hash collisions cannot change a verdict.
"""

from __future__ import annotations

import mmap
import os
import re
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.stored import in_arrow, read_text_table

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
_PARTS = re.compile(r"(?s).*?://([^/?#]*)([^?#]*)")
_LOWER = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for null or text without ``://``."""
    found = _PARTS.match(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class DigestFile:
    """Sorted keys, then each rule's end in the text that follows, then that text.

    A stored entry is ``rule<tab>verdict``; the header holds the number of rules
    and the lengths that rule paths have.
    """

    @staticmethod
    def write(rules: Iterable[tuple[str, str]], path: str) -> None:
        from xxhash import xxh64_intdigest
        entries = sorted((xxh64_intdigest(rule), rule, verdict) for rule, verdict in rules)
        texts = [f"{rule}\t{verdict}".encode() for _, rule, verdict in entries]
        lengths = sorted({len(rule) - rule.index("/") for _, rule, _ in entries})
        with open(path, "wb") as file:
            np.array([len(entries), len(lengths), *lengths], "<u8").tofile(file)
            np.array([key for key, _, _ in entries], "<u8").tofile(file)
            np.cumsum([0, *map(len, texts)], dtype="<u8").tofile(file)
            file.writelines(texts)

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        n, m = (int(x) for x in np.frombuffer(self.data, "<u8", 2))
        self.path_lengths = np.frombuffer(self.data, "<u8", m, 16).tolist()
        self.keys = np.frombuffer(self.data, "<u8", n, 16 + 8 * m)
        self.ends = np.frombuffer(self.data, "<u8", n + 1, 16 + 8 * (m + n))
        self.text_at = 16 + 8 * (m + 2 * n + 1)

    def _entry(self, i: int) -> tuple[str, str]:
        a, b = int(self.ends[i]) + self.text_at, int(self.ends[i + 1]) + self.text_at
        return tuple(self.data[a:b].decode().rsplit("\t", 1))

    def find(self, rules: list[str]) -> list[str | None]:
        """The stored verdict of each rule text, or none."""
        from xxhash import xxh64_intdigest
        keys = np.fromiter(map(xxh64_intdigest, rules), np.uint64, len(rules))
        first = np.searchsorted(self.keys, keys)
        found: list[str | None] = [None] * len(rules)
        inside = first < len(self.keys)
        inside[inside] = self.keys[first[inside]] == keys[inside]
        for i in np.flatnonzero(inside):
            at = int(first[i])
            while at < len(self.keys) and self.keys[at] == keys[i]:
                rule, verdict = self._entry(at)
                if rule == rules[i]:
                    found[i] = verdict
                    break
                at += 1
        return found


def _fitting(host: str, path: str, path_lengths: list[int]) -> list[str]:
    """Every rule text that would fit the URL, longest first."""
    labels = host.split(".") if host else []
    prefixes = [path[:n] for n in path_lengths if len(path) >= n]
    return sorted((".".join(labels[i:]) + p for i in range(len(labels)) for p in prefixes),
                  key=len, reverse=True)


def _judge(file_name: str, otherwise: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = DigestFile(SparkFiles.get(file_name))
        for batch in batches:
            parts = [split_url(url) for url in batch.column(1).to_pylist()]
            probes = [_fitting(host, path, digests.path_lengths) for host, path in parts]
            verdicts = iter(digests.find([rule for own in probes for rule in own]))
            best = [next((x for x in [(r, next(verdicts)) for r in own] if x[1]), (None, otherwise))
                    for own in probes]
            columns = [[h for h, _ in parts], [p for _, p in parts],
                       [r for r, _ in best], [v for _, v in best]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.string()) for c in columns)],
                ["page_id", "host", "path", "rule", "verdict"])
    return run


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]],
               otherwise: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every URL.

    A rule is ``host`` plus a path that begins with ``/``. It fits a URL on that host
    or a subdomain whose path starts with the rule's path; the longest fitting rule
    decides, and a URL without one gets ``otherwise`` and a null ``rule``. ``pages``
    needs ``page_id`` and ``url``; null or malformed URLs have an empty host and path
    and match nothing. Repeated rows are judged each.
    """
    folder = tempfile.mkdtemp(prefix="riskloom-rules-")
    file = tempfile.NamedTemporaryFile(dir=folder, suffix=".digests", delete=False)
    file.close()
    DigestFile.write(rules, file.name)
    pages.sparkSession.sparkContext.addFile(file.name)
    return in_arrow(pages.select("page_id", "url"), _judge(os.path.basename(file.name), otherwise),
                    "page_id long, host string, path string, rule string, verdict string")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's URL is allowed, and by which rule."""
    return judge_urls(read_text_table(spark, data_dir, "pages"), RULES.items())
