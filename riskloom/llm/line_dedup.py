"""Removal of repeated and nearly repeated lines through deletion neighbourhoods.

Two lines within one word edit become equal when one word is deleted from each, or
from the longer one. Every line therefore emits a hashed key for each word left out;
lines that share a key are compared, and all but the earliest go. Before that, a
cheap test spares most lines this work: one edit leaves the first or the last half of
a line intact, so a line that shares neither half with another has no near copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.stored import read_text_table, stored

NEAR_WORDS = 8
_LINE = ["line_hash", "line_check"]
_DOC = ["doc_key", "text_key"]
_NO_ID = 2**63 - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _words(line: str) -> Column:
    return F.split(line, " ")


def _keyed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    return docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_key"),
                       F.xxhash64("text").alias("text_key"), *columns)


def _lines(docs: DataFrame) -> DataFrame:
    """One row per non-blank line; equal documents count as one."""
    return (_keyed(docs, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.trim("line") != "")
            .select("*", F.xxhash64("line").alias("line_hash"), F.hash("line").alias("line_check")))


def _halves(words: Column) -> Column:
    """Hashes of the first and last words, half as many as the line or a shorter one has."""
    n = F.size(words)
    ends = F.array_distinct(F.array(F.floor(n / 2), F.floor((n - 1) / 2)).cast("array<int>"))
    return F.when(n >= NEAR_WORDS, F.flatten(F.transform(ends, lambda m: F.array(
        F.xxhash64(F.lit(1), m, F.slice(words, 1, m)),
        F.xxhash64(F.lit(2), m, F.slice(words, -m, m))))))


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, x: total.bitwiseXOR(x))


def _xor_before(values: Column) -> Column:
    """For each value, the XOR of all values before it."""
    start = F.struct(F.lit(0).cast("bigint").alias("total"), F.array().cast("array<bigint>").alias("seen"))
    return F.aggregate(values, start, lambda s, x: F.struct(
        s["total"].bitwiseXOR(x).alias("total"), F.array_append(s["seen"], s["total"]).alias("seen")))["seen"]


def _running_xor(values: Column) -> Column:
    """``_xor_before`` in pieces, because appending to a long array copies it each time."""
    n = F.size(values)
    piece = F.greatest(F.lit(64), F.ceil(F.sqrt(n))).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), F.floor((n - 1) / piece).cast("int")),
                         lambda k: F.slice(values, k * piece + 1, piece))
    return _with(pieces, lambda parts: F.flatten(F.zip_with(
        parts, _xor_before(F.transform(parts, _xor)),
        lambda part, before: F.transform(_xor_before(part), lambda x: x.bitwiseXOR(before)))))


def _left_out(words: Column) -> Column:
    """Keys of the line without each of its words, and of the entire line.

    Every word is hashed with its place, so a key stands for the remaining words in their
    order. Where the line closes up, the words behind the gap count one place lower.
    """
    n = F.size(words)
    places = F.transform(words, lambda word, i: F.struct(
        F.xxhash64(word, i).alias("here"), F.xxhash64(word, i - 1).alias("lower")))

    def keys(places: Column) -> Column:
        whole, lowered = _xor(places["here"]), _xor(places["lower"])
        moved = _running_xor(F.transform(places, lambda p: p["here"].bitwiseXOR(p["lower"])))
        variants = _with(F.struct(whole.alias("whole"), lowered.alias("lowered")), lambda line: F.transform(
            F.arrays_zip(places.alias("place"), moved.alias("moved")), lambda x, i: F.array(
                F.struct(F.xxhash64(n, i, line["whole"].bitwiseXOR(x["place"]["here"])).alias("key"),
                         F.lit("replaced").alias("kind")),
                F.struct(F.xxhash64(n - 1, line["lowered"].bitwiseXOR(x["moved"]).bitwiseXOR(x["place"]["lower"]))
                         .alias("key"), F.lit("shortened").alias("kind")))))
        entire = F.struct(F.xxhash64(n, whole).alias("key"), F.lit("entire").alias("kind"))
        return F.concat(F.flatten(variants), F.array(entire))
    return _with(places, keys)


def _one_edit(a: Column, b: Column) -> Column:
    """Whether two different word lists are equal but for one word in the same place."""
    at = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    rest_a = at + (F.size(a) >= F.size(b)).cast("int")
    rest_b = at + (F.size(b) >= F.size(a)).cast("int")
    return F.slice(a, rest_a, F.size(a)) == F.slice(b, rest_b, F.size(b))


def _near_repeats(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """First places of distinct lines that are one word edit away from an earlier line."""
    halves = firsts.select("first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    wanted = (halves.join(shared, "half").select("first.*").distinct().groupBy(*_DOC)
              .agg(F.collect_list("line_no").alias("numbers")))
    texts = _with(F.split("text", "\n"), lambda lines: F.transform(
        "numbers", lambda i: F.struct(i.alias("line_no"), F.get(lines, i).alias("line"))))
    lines = stored(_keyed(docs, "text").join(wanted, _DOC).dropDuplicates(_DOC)
                   .select(*_DOC, F.inline(texts))
                   .select(F.struct(*_DOC, "line_no").alias("place"), "line"), "lines")

    keys = lines.select("place", F.inline(_with(_words("line"), _left_out)))
    met = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    keys = stored(keys.join(met, "key"), "variants")
    # All lines under a key are one edit apart, so the earliest is partner enough.
    entire = F.col("kind") == "entire"
    earliest = keys.groupBy("key").agg(F.min(F.when(entire, F.col("place"))).alias("entire"),
                                       F.min(F.when(~entire, F.col("place"))).alias("edited"))
    partner = F.when(F.col("kind") == "shortened", F.col("entire")).otherwise(F.col("edited"))
    pairs = (keys.join(earliest, "key").select("place", partner.alias("earlier"))
             .where("earlier < place").distinct())
    return (pairs.join(lines.select("place", "line"), "place")
            .join(lines.select(F.col("place").alias("earlier"), F.col("line").alias("other")), "earlier")
            .where(_one_edit(_words("line"), _words("other"))).select("place").distinct())


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove lines that repeat an earlier line, exactly or but for one word.

    ``docs`` needs ``doc_id`` and ``text``. Lines are ordered by ``doc_id`` (nulls
    last) and their place in the text. A line goes if the same line, or one with a
    single word inserted, deleted or replaced, comes earlier; lines of fewer than
    ``NEAR_WORDS`` words go only if equal. Blank lines stay.

    Returns two columns: ``doc``, a struct of the input row with all its columns, and
    ``removed``, the numbers of the lines that go (counted from 0, null if none);
    ``without_lines`` applies them. A null text stays null. Rows with equal id and
    text count as one document and are treated alike.
    """
    lines = _lines(docs)
    place = F.struct(*_DOC, "line_no")
    firsts = stored(lines.withColumn("halves", _with(_words("line"), _halves)).groupBy(*_LINE)
                    .agg(F.min(place).alias("first"), F.first("halves").alias("halves")), "firsts")
    near = _near_repeats(docs, firsts).withColumnRenamed("place", "first").withColumn("near", F.lit(True))
    judged = firsts.select(*_LINE, "first").join(near, "first", "left")
    removed = (lines.select(*_DOC, "line_no", *_LINE).join(judged, _LINE)
               .where(F.col("near").isNotNull() | (F.col("first") != place))
               .groupBy(*_DOC).agg(F.collect_set("line_no").alias("removed")))
    return (_keyed(docs, F.struct("*").alias("doc")).join(removed, _DOC, "left")
            .select("doc", "removed"))


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines numbered in ``removed``."""
    rest = _with(F.split(text, "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed),
        lambda i: F.get(lines, i)), "\n"))
    return F.when(removed.isNull(), text).otherwise(rest)


def shorten_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines; documents left without any text go.

    ``n_chars``, if there is such a column, follows the new text.
    """
    found = drop_repeated_lines(docs)
    shorter = found.select("doc.*", without_lines(F.col("doc.text"), F.col("removed")).alias("shorter_text"))
    rest = shorter.withColumn("text", F.col("shorter_text")).where(F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(*docs.columns)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and how many lines went."""
    found = drop_repeated_lines(read_text_table(spark, data_dir, "documents"))
    return found.select("doc.doc_id", without_lines(F.col("doc.text"), F.col("removed")).alias("text"),
                        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"))
