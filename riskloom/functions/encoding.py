"""Category codes, ledger type normalisation and one-hot flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.vocab import LEDGER_TYPES, LEGACY_TYPE_NAMES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: dict) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def encode_vocab(col: Column | str, vocab: list[str], base: int = 1) -> Column:
    """Position of the value in a fixed vocabulary (exact match); unknown or null is 0.

    ``base`` 1 gives codes 1..n, base 0 gives 0..n-1 (so the first entry
    and unknown values share code 0).
    """
    pos = F.array_position(F.array(*[F.lit(v) for v in vocab]), _col(col))
    code = F.coalesce(pos, F.lit(0))
    if base == 1:
        return code.cast("int")
    return F.when(code > 0, code - 1).otherwise(F.lit(0)).cast("int")


def normalize_type(col: Column | str) -> Column:
    """Map legacy ledger type spellings to canonical names; others pass through."""
    c = _col(col)
    return F.coalesce(F.try_element_at(literal_map(LEGACY_TYPE_NAMES), c), c)


def type_flags(type_col: Column | str) -> dict[str, Column]:
    """One-hot type columns, type code and the high-risk type flags (0/1 ints)."""
    t = _col(type_col)
    out = {f"type_{name}": F.coalesce((t == name).cast("int"), F.lit(0)) for name in LEDGER_TYPES}
    out["typeEncoded"] = encode_vocab(t, LEDGER_TYPES, base=0)
    out["isHighRiskType"] = F.coalesce(t.isin("CASH_OUT", "TRANSFER").cast("int"), F.lit(0))
    out["isTransfer"] = F.coalesce((t == "TRANSFER").cast("int"), F.lit(0))
    out["isCashOut"] = F.coalesce((t == "CASH_OUT").cast("int"), F.lit(0))
    return out


def party_flags(orig: Column | str, dest: Column | str) -> dict[str, Column]:
    """Customer (C) or merchant (M) nature of the two parties, case sensitive."""
    o, d = _col(orig), _col(dest)
    oc = F.coalesce(o.startswith("C").cast("int"), F.lit(0))
    dm = F.coalesce(d.startswith("M").cast("int"), F.lit(0))
    dc = F.coalesce(d.startswith("C").cast("int"), F.lit(0))
    return {
        "origIsCustomer": oc,
        "destIsMerchant": dm,
        "destIsCustomer": dc,
        "isC2C": oc * dc,
        "isC2M": oc * dm,
    }
