"""Corpus-wide values for blocks of coded text, without a dictionary that every task holds.

A block is one row: a few megabytes of text in coded form, and a list of the distinct keys
in it. Totals over the corpus come from those lists. A block is then sent the values of its
own keys only, so no task's memory grows with the vocabulary of the corpus, and a key that
occurs everywhere adds one row for each block, however often it occurs in it.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.stored import stored
from riskloom.session import ship_package

# Rows of a megabyte: small row groups keep a reader's buffers small.
_LARGE_ROWS = {"compression": "zstd", "parquet.block.size": str(32 << 20),
               "parquet.block.size.row.check.min": "4", "parquet.page.size.row.check.min": "4"}


def block_numbers() -> Iterator[int]:
    """Numbers for the blocks of this task that no other task gives."""
    number = TaskContext.get().partitionId() << 33
    while True:
        yield number
        number += 1


def packed(**arrays: np.ndarray) -> bytes:
    file = io.BytesIO()
    np.savez(file, **arrays)
    return file.getvalue()


def joined_runs(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``pool`` that begin at ``starts``, laid end to end."""
    before = np.cumsum(lengths) - lengths
    return pool[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def unpacked(column: pa.ChunkedArray | pa.Array) -> dict[str, np.ndarray]:
    """The arrays of a block; ``column`` holds its one row."""
    return dict(np.load(io.BytesIO(column[0].as_py())))


def stored_blocks(blocks: DataFrame, name: str) -> DataFrame:
    return stored(blocks, name, **_LARGE_ROWS)


def listed_keys(blocks: DataFrame) -> DataFrame:
    """One row per block and key: ``block``, its place ``at`` in the list, and the key's fields."""
    return blocks.select("block", F.posexplode("keys").alias("at", "key")).select("block", "at", "key.*")


def with_values(blocks: DataFrame, values: DataFrame,
                function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Call ``function`` with each block and the rows of ``values`` that name it in ``block``."""
    ship_package(blocks.sparkSession)
    values = values.toDF(*values.columns)  # its own columns, also where it comes from the blocks
    return blocks.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(function, schema)


def scattered(values: pa.Table, column: str, size: int, default: int) -> np.ndarray:
    """``column`` by each key's place in the block's list; ``default`` where no row came."""
    out = np.full(size, default, np.int64)
    out[values["at"].to_numpy()] = values[column].to_numpy()
    return out
