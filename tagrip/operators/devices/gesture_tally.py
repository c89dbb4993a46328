"""Accumulate a gesture's steps inside a task, one segment at a time.

The totals are plain sums until MIN_STILL_STEPS motionless steps have been seen. After that, a small
step resets the totals if they have reached the swipe threshold, so a segment's effect depends on its
initial totals. These only determine which step triggers the first reset, so the possible outcomes
are few enough to enumerate.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

# In percentage points of channel balance: the minimum total for a swipe, and the exclusive upper bound of a small step.
SWIPE_THRESHOLD = 50
SMALL_STEP_THRESHOLD = 20

# Minimum numbers of motionless and drifting steps required to detect a hover.
MIN_STILL_STEPS = 10
MIN_DRIFTING_STEPS = 2

# Hover type indicated by a small step, keyed by the number of axes on which it moved.
HOVER_SIGNS = {0: "near", 2: "far"}

Move = Sequence[int]


class GestureState(NamedTuple):
    """Accumulated state of a sequence of steps. The latest ``hover`` is valid only after enough drifting steps."""

    vertical: int = 0
    sideways: int = 0
    still: int = 0
    drifting: int = 0
    hover: str | None = None
    drifting_at_hover: int = 0


class SegmentOutcome(NamedTuple):
    """A segment's contribution to the state if its first reset occurs at cumulative offset ``cancel_at``."""

    cancel_at: Move | None
    added: GestureState


def advance_state(state: GestureState, moves: Iterable[Move]) -> GestureState:
    """Return the state after applying the given steps."""
    vertical, sideways, still, drifting, hover, drifting_at_hover = state
    for vertical_delta, sideways_delta in moves:
        vertical = vertical + vertical_delta
        sideways = sideways + sideways_delta
        if (
            abs(vertical_delta) >= SMALL_STEP_THRESHOLD
            or abs(sideways_delta) >= SMALL_STEP_THRESHOLD
        ):
            continue
        moving_axes = (vertical_delta != 0) + (sideways_delta != 0)
        still += moving_axes == 0
        if abs(vertical) < SWIPE_THRESHOLD and abs(sideways) < SWIPE_THRESHOLD:
            drifting += moving_axes > 0
            if still >= MIN_STILL_STEPS and moving_axes in HOVER_SIGNS:
                hover = HOVER_SIGNS[moving_axes]
                drifting_at_hover = drifting
        elif still >= MIN_STILL_STEPS:
            vertical = sideways = 0
    return GestureState(vertical, sideways, still, drifting, hover, drifting_at_hover)


def enumerate_outcomes(
    moves: Sequence[Move], prefix_sums: GestureState
) -> Iterator[SegmentOutcome]:
    """Yield a segment's possible outcomes, given the ``prefix_sums`` of the preceding segments.

    There are fewer than 4 * SWIPE_THRESHOLD outcomes.
    """

    def compute_delta(start: Move, baseline: Move) -> GestureState:
        end = advance_state(GestureState(*start, prefix_sums.still), moves)
        return GestureState(
            end.vertical - baseline[0],
            end.sideways - baseline[1],
            end.still - prefix_sums.still,
            *end[3:],
        )

    if prefix_sums.still < MIN_STILL_STEPS:
        yield SegmentOutcome(None, compute_delta(prefix_sums[:2], prefix_sums[:2]))
        return

    # The initial totals that have not triggered a reset so far form a bounding box, which shrinks with each outcome.
    bounds, offset = [(-(2**62), 2**62)] * 2, (0, 0)
    for move in moves:
        offset = (offset[0] + move[0], offset[1] + move[1])
        corners = product(*bounds) if max(map(abs, move)) < SMALL_STEP_THRESHOLD else ()
        if reset_start := next(
            (corner for corner in corners if _is_swipe(corner, offset)), None
        ):
            yield SegmentOutcome(offset, compute_delta(reset_start, (0, 0)))
            bounds = [
                (
                    max(low, 1 - SWIPE_THRESHOLD - shift),
                    min(high, SWIPE_THRESHOLD - 1 - shift),
                )
                for (low, high), shift in zip(bounds, offset)
            ]
            if any(low > high for low, high in bounds):
                return
    no_reset_start = next(product(*bounds))
    yield SegmentOutcome(None, compute_delta(no_reset_start, no_reset_start))


def apply_outcome(
    state: GestureState, outcomes: Iterable[SegmentOutcome]
) -> GestureState:
    """Return the state after a segment, using the first outcome that matches the current state."""
    cancel_at, delta = next(
        outcome
        for outcome in outcomes
        if outcome.cancel_at is None or _is_swipe(state, outcome.cancel_at)
    )
    vertical, sideways = state[:2] if cancel_at is None else (0, 0)
    return GestureState(
        vertical + delta.vertical,
        sideways + delta.sideways,
        state.still + delta.still,
        state.drifting + delta.drifting,
        delta.hover or state.hover,
        (
            state.drifting + delta.drifting_at_hover
            if delta.hover
            else state.drifting_at_hover
        ),
    )


def _is_swipe(start: Move, offset: Move) -> bool:
    return (
        abs(start[0] + offset[0]) >= SWIPE_THRESHOLD
        or abs(start[1] + offset[1]) >= SWIPE_THRESHOLD
    )
