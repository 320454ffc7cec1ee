"""Personal data in texts: patterns propose, checksums confirm, nearby words weigh.

Everything is a column expression on one row, so no text moves and nothing is gathered.
Patterns are written so that a search takes time in proportion to the text: runs are
matched possessively, and a search starts only where a run starts or the last find ended.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.stored import read_text_table

NEARBY = 48         # characters before a find in which words count
ACCEPTED = 0.5
FAVOURED, DOUBTED = 0.4, -0.4
_PREFIX_BLOCK = 256

_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_CARD_WORDS = "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta"
_PHONE_WORDS = "phone|tel|call|mobile|fax|cell|telefon|téléphone|teléfono"
_NUMBER_WORDS = "order|invoice|isbn|serial|version|ticket|tracking"


@dataclass(frozen=True)
class Detector:
    """One way to find a kind of personal data.

    A find that fails ``confirm`` is dropped. ``score`` rises if a word in ``words`` stands
    shortly before the find and falls for one in ``doubts``; finds below the accepted score
    go. A detector that is ``certain`` keeps all its confirmed finds, and other detectors
    add nothing that overlaps them.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column] | None = None
    score: float = 1.0
    words: str = ""
    doubts: str = ""
    certain: bool = False


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    return F.call_function("luhn_check", number)


def is_card(text: Column) -> Column:
    """16 to 19 digits whose Luhn sum is right."""
    return F.length(digits(text)).between(16, 19) & passes_luhn(digits(text))


def is_iban(text: Column) -> Column:
    """An account number of 15 to 34 characters that leaves 1 when divided by 97."""
    plain = F.regexp_replace(text, " ", "")
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def take(rest: Column, character: Column) -> Column:
        value = F.ascii(character)
        return F.when(value < 58, (rest * 10 + value - 48) % 97).otherwise((rest * 100 + value - 55) % 97)
    return F.length(plain).between(15, 34) & (F.aggregate(F.split(turned, ""), F.lit(0), take) == 1)


DETECTORS = (
    Detector("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++", certain=True),
    Detector("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", certain=True,
             confirm=lambda found: found.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})){3}$")),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", is_card, certain=True),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", certain=True,
             confirm=lambda found: F.length(digits(found)).between(8, 15)),
    # Numbers side by side, such as two cards in a row, are one run to the pattern above.
    Detector("card", r"(?<![0-9A-Za-z])[3-6][0-9]{12,18}(?![0-9A-Za-z])", passes_luhn, 0.6, _CARD_WORDS, _NUMBER_WORDS),
    Detector("phone", r"(?<![0-9A-Za-z+-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z-])", None, 0.3, _PHONE_WORDS, _NUMBER_WORDS),
    Detector("iban", r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![0-9A-Za-z])", is_iban, 0.8),
    Detector("national_id", r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])", None, 0.3, "ssn|social security"),
    Detector("secret", r"(?<=[\"'=:\x20])[A-Za-z0-9_/+-]{16,}(?=[\"'\s]|$)", None, 0.1,
             r"(?:token|secret|password|passwd|api.?key)[\"']?\s*[=:]\s*[\"']?$"),
)


def _with(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _running_sums(values: Column) -> Column:
    """Sums up to each element, by sums of blocks, so that long arrays stay cheap."""
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, b: a + b)

    def sums(values: Column) -> Column:
        size = F.lit(_PREFIX_BLOCK)
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / size).cast("int")),
                             lambda i: total(F.slice(values, i * size + 1, size)))
        return _with(blocks, lambda blocks: F.transform(values, lambda _, i: total(
            F.slice(blocks, F.lit(1), F.floor(i / size).cast("int")))
            + total(F.slice(values, F.floor(i / size).cast("int") * size + 1, i % size + 1))))
    return _with(values, sums)


def located(text: Column, pattern: str) -> Column:
    """All finds of ``pattern``, leftmost first: ``start``, ``end``, ``found`` and the text ``before``.

    Positions count code points; ``before`` reaches back to the last find at most.
    """
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.split(text, pattern, -1).alias("gap"))

    def place(parts: Column) -> Column:
        ends = _running_sums(F.transform(parts, lambda p: F.length(p["gap"]) + F.length(p["found"])))
        return F.transform(F.arrays_zip(parts.alias("part"), ends.alias("end")), lambda x: F.struct(
            (x["end"] - F.length(x["part"]["found"])).alias("start"), x["end"].alias("end"),
            x["part"]["found"].alias("found"), F.right(x["part"]["gap"], F.lit(NEARBY)).alias("before")))
    return _with(F.filter(parts, lambda p: p["found"].isNotNull()), place)


def _judged(text: Column, detector: Detector, rank: int) -> Column:
    """The detector's accepted finds with their scores."""
    def score(find: Column) -> Column:
        total = F.lit(detector.score)
        for words, change in ((detector.words, FAVOURED), (detector.doubts, DOUBTED)):
            if words:
                total += F.when(find["before"].rlike(f"(?iu)(?<!\\p{{L}})(?:{words})"), change).otherwise(0.0)
        return total
    found = located(text, detector.pattern)
    if detector.confirm:
        found = F.filter(found, lambda find: detector.confirm(find["found"]))
    scored = F.transform(found, lambda find: F.struct(
        F.lit(rank).alias("rank"), find["start"].alias("start"), find["end"].alias("end"),
        F.lit(detector.kind).alias("kind"), score(find).alias("score")))
    return scored if detector.certain else F.filter(scored, lambda find: find["score"] >= ACCEPTED)


def personal_data(text: Column, detectors: tuple[Detector, ...] = DETECTORS) -> tuple[Column, Column]:
    """The certain finds in ``text``, and those that other detectors may add to them.

    Both are arrays of ``rank`` (of the kind), ``start``, ``end``, ``kind`` and ``score``,
    in order of kind and place.
    """
    kinds = list(dict.fromkeys(d.kind for d in detectors))
    text = F.coalesce(text, F.lit(""))
    sides = []
    for certain in (True, False):
        finds = [_judged(text, d, kinds.index(d.kind)) for d in detectors if d.certain == certain]
        sides.append(F.array_sort(F.concat(*finds)))
    return sides[0], sides[1]


def find_personal_data(docs: DataFrame, detectors: tuple[Detector, ...] = DETECTORS) -> DataFrame:
    """Where each text holds personal data.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns per row
    ``doc_id``, ``certain`` (finds of the certain detectors) and ``finds`` (all finds,
    in order of kind and place), each an array of ``kind``, ``start``, ``end`` (exclusive)
    and ``score``; positions count code points. Null and empty texts have no finds;
    repeated rows are judged each.
    """
    certain, added = personal_data(F.col("text"), detectors)

    def free(find: Column) -> Column:
        return ~F.exists("certain", lambda c: (c["start"] < find["end"]) & (find["start"] < c["end"]))
    found = docs.select("doc_id", certain.alias("certain"), added.alias("added"))
    every = F.array_sort(F.concat("certain", F.filter("added", free)))

    def shown(finds: Column) -> Column:
        return F.transform(finds, lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"),
                                                     f["end"].alias("end"), f["score"].alias("score")))
    return found.select("doc_id", shown(F.col("certain")).alias("certain"), shown(every).alias("finds"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = find_personal_data(read_text_table(spark, data_dir, "documents"))

    def listed(finds: str) -> Column:
        return F.array_join(F.transform(finds, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(listed("certain"), 256).alias("base_sha256"), listed("finds").alias("spans"))
