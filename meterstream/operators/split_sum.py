"""The sum of many doubles, added one at a time in order, from blocks that are added up in parallel.

Each addition of doubles rounds to a grid whose step depends on the size of the
sum: between two neighbouring powers of two the step is the same. As long as
the sum stays there, a value therefore adds a whole number of steps, whatever
the sum is. Only a value that lies exactly half-way between two steps depends
on the sum, namely on whether its number of steps is odd. So a block of values
adds one fixed number of steps to an even sum and one to an odd sum, and both
can be found before the sum is known.

It only has to be known between which powers of two the sum lies, and a plain
sum tells that, with a bound for its rounding errors. Blocks in which the sum
may pass a power of two are added up in order once their start is known. A
growing sum passes one each time it doubles, so these are few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meterstream.streaming.shipping import ship_package

#: Bits of a double behind the leading one.
_BITS = 52


def block_steps(values: np.ndarray, about: float, slack: float) -> tuple[float, int, int] | None:
    """What a block adds to a sum that is ``about`` at its start, give or take ``slack``.

    Returns the size of a step, with the sum's sign, and the number of steps
    that the block adds to an even sum and to an odd one; or None if the sum may
    leave its two powers of two on the way.
    """
    sign = -1.0 if about < 0 else 1.0
    course = np.cumsum(np.concatenate(([about], values))) * sign
    low, high = float(course.min() - slack), float(course.max() + slack)
    if not (0 < low and high < np.inf):
        return None
    least = 2.0 ** (np.frexp(low)[1] - 1)
    step = float(least * 2.0**-_BITS)
    if step < np.finfo(float).tiny or low <= least + 2 * step or high >= 2 * least - 2 * step:
        return None
    scaled = values * sign / step
    whole = np.floor(scaled)
    rest = scaled - whole
    steps = whole.astype(np.int64) + (rest > 0.5)
    halves = np.cumsum(steps)[rest == 0.5] % 2  # whether the steps up to each of them are odd
    added = []
    for odd in (0, 1):
        up = 0
        for parity in halves.tolist():
            up += (odd + parity + up) % 2  # half-way goes to the even neighbour
        added.append(int(steps.sum()) + up)
    return step * sign, added[0], added[1]


def add_steps(total: float, step: float, even: int, odd: int) -> float:
    """The sum behind a block, from the one before it."""
    steps = int(total / step)
    return (steps + (odd if steps % 2 else even)) * step


def add_in_order(total: float, values: np.ndarray) -> float:
    return float(np.cumsum(np.concatenate(([total], values)))[-1])


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's steps; its values go on only if they have to be added in order."""
    for batch in batches:
        rows = {"_step": [], "_even": [], "_odd": [], "_values": []}
        for values, about, so_far, size in zip(batch.column("_voltages"), *(batch.column(name).to_pylist() for name in ("_about", "_so_far", "_size"))):
            values = values.values.to_numpy(zero_copy_only=False)
            # However they are added, each addition errs by less than a last bit of the values' total size.
            steps = block_steps(values, about, so_far * size * 2.0 ** (1 - _BITS))
            for name, value in zip(rows, (*steps, None) if steps else (None, None, None, values)):
                rows[name].append(value)
        kinds = (pa.float64(), pa.int64(), pa.int64(), pa.list_(pa.float64()))
        columns = [pa.array(column, kind) for column, kind in zip(rows.values(), kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("_key"), batch.column("_block"), *columns], names=["_key", "_block", *rows])


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum before each block, from block to block; a household's blocks arrive in order."""
    household, total = None, 0.0
    for batch in batches:
        sums = []
        for name, step, even, odd, values in zip(*(batch.column(column).to_pylist() for column in ("_key", "_step", "_even", "_odd")), batch.column("_values")):
            if name != household:
                household, total = name, 0.0
            sums.append(total)
            total = add_in_order(total, values.values.to_numpy(zero_copy_only=False)) if step is None else add_steps(total, step, even, odd)
        yield pa.RecordBatch.from_arrays([batch.column("_key"), batch.column("_block"), pa.array(sums, pa.float64())], names=["_key", "_block", "_sum"])


def sums_before(blocks: DataFrame) -> DataFrame:
    """``_key, _block`` and ``_sum``, the sum of all values in the blocks before, as a single pass in order gives it.

    ``blocks`` has a row for each ``_key`` and ``_block`` with its values in
    ``_voltages``, a plain sum of all before it in ``_about``, and up to its end
    the number of values in ``_so_far`` and their total size in ``_size``.
    """
    ship_package(blocks.sparkSession)
    names = [blocks.schema["_key"], blocks.schema["_block"]]
    fields = T.StructType.fromDDL("_step double, _even long, _odd long, _values array<double>").fields
    steps = blocks.mapInArrow(_steps, T.StructType([*names, *fields]))
    return steps.repartition("_key").sortWithinPartitions("_key", "_block").mapInArrow(_chained, T.StructType([*names, T.StructField("_sum", T.DoubleType())]))
