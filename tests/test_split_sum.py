"""Sums of blocks found in parallel, against a single pass in order: equal to the last bit."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterstream.operators import split_sum


def _chain(values, size, spoiled=0.0):
    """The sum after every block, by steps where possible, and how many blocks had to be added in order."""
    total, in_order, ends = 0.0, 0, []
    for start in range(0, len(values), size):
        block, before = values[start : start + size], values[:start]
        about = float(np.sum(before)) * (1 + spoiled)
        slack = (start + len(block)) * float(np.abs(values[: start + len(block)]).sum()) * 2.0**-51 + abs(about * spoiled) * 2
        steps = split_sum.block_steps(block, about, slack)
        if steps is None:
            in_order += 1
            for v in block:
                total += v
        else:
            total = split_sum.add_steps(total, *steps)
        ends.append(total)
    return ends, in_order


def _plain(values, size):
    total, ends = 0.0, []
    for k, v in enumerate(values, 1):
        total += v
        if k % size == 0 or k == len(values):
            ends.append(total)
    return ends


@pytest.mark.parametrize("make", [
    lambda draw: np.round(draw.normal(240, 5, 60_000), 2),
    lambda draw: draw.normal(240, 5, 60_000),
    lambda draw: -draw.uniform(0, 1, 60_000),
    lambda draw: np.where(draw.random(60_000) < 0.01, 0.0, draw.integers(1, 2**30, 60_000) * 2.0**-20),
])
def test_blocks_give_the_doubles_of_a_single_pass(make):
    values = make(np.random.default_rng(5))
    ends, in_order = _chain(values, 500)
    assert ends == _plain(values.tolist(), 500)
    assert in_order <= 12 < len(ends)


def test_halves_go_to_the_even_neighbour():
    """Values of half a last bit of the sum: each one's effect depends on the sum before it."""
    draw = np.random.default_rng(6)
    values = np.concatenate(([2.0**53 + 2**40], draw.integers(1, 8, 3000).astype(float)))
    ends, in_order = _chain(values, 50)
    assert ends == _plain(values.tolist(), 50) and in_order < 5


@settings(max_examples=200, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_subnormal=True), min_size=1, max_size=80), st.integers(1, 9))
def test_any_values_in_any_blocks(values, size):
    assert _chain(np.array(values), size)[0] == _plain(values, size)
