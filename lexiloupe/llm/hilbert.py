"""Hilbert curve index of a grid cell, computed as a Column expression.

The curve is evaluated as a state machine (Hamilton, "Compact Hilbert Indices", 2006). A state
encodes the corner at which the curve enters a cube and the axis along which it exits. One bit from
each coordinate selects a sub-cube, which determines the next index digit and the next state.
"""

import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, get, lit, struct, when

from lexiloupe.errors import InvalidSettings
from lexiloupe.llm.text import let
from lexiloupe.session import nested_literal

MAX_DIMENSIONS = 6
MAX_BITS = 10


def validate_grid(n_dimensions: int, bits: int) -> None:
    """Reject grids whose transition table would be too large or whose index could overflow a long."""
    if not (1 <= n_dimensions <= MAX_DIMENSIONS and 1 <= bits <= MAX_BITS):
        raise InvalidSettings(
            f"a curve has 1 to {MAX_DIMENSIONS} dimensions of 1 to {MAX_BITS} bits, "
            f"not {n_dimensions} of {bits}"
        )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of `coordinates`, each an integer from 0 to 2^`bits` - 1."""
    validate_grid(len(coordinates), bits)
    n_corners = 1 << len(coordinates)
    transitions = nested_literal(
        _moves(len(coordinates)), "array<struct<digit: int, state: int>>"
    )
    bit_masks = nested_literal(
        [1 << bit for bit in reversed(range(bits))], "array<int>"
    )

    def encode_cell(cell: Column) -> Column:
        def apply_transition(acc: Column, bit_mask: Column) -> Column:
            corner = sum(
                when(cell[axis].bitwiseAND(bit_mask) > 0, 1 << axis).otherwise(0)
                for axis in range(len(coordinates))
            )
            transition = get(transitions, acc["state"] * n_corners + corner)
            index = acc["index"] * n_corners + transition["digit"]
            return struct(index.alias("index"), transition["state"].alias("state"))

        initial = struct(lit(0).cast("long").alias("index"), lit(0).alias("state"))
        return aggregate(bit_masks, initial, apply_transition, lambda acc: acc["index"])

    return let(array(*coordinates), encode_cell)


@functools.cache
def _moves(n_axes: int) -> list[dict[str, int]]:
    """Build the transition table of digits and next states, ordered by state and then sub-cube."""
    corners = range(1 << n_axes)
    gray_codes = [digit ^ digit >> 1 for digit in corners]

    def rotate_left(corner: int, shift: int) -> int:
        shift %= n_axes
        return (corner << shift | corner >> n_axes - shift) & corners[-1]

    transitions = []
    for entry, axis, corner in itertools.product(corners, range(n_axes), corners):
        digit = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
        subcube_entry = gray_codes[(digit - 1) & ~1] if digit else 0
        odd_digit = (digit - 1) | 1
        subcube_axis = (odd_digit ^ odd_digit + 1).bit_length() - 1 if digit else 0
        next_entry = entry ^ rotate_left(subcube_entry, axis + 1)
        next_axis = (axis + subcube_axis + 1) % n_axes
        transitions.append({"digit": digit, "state": next_entry * n_axes + next_axis})
    return transitions
