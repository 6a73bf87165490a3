"""User lifecycle states for growth accounting.

The daily and weekly rules both take ``active`` (whether the user was active on the given day) and
``gap`` (days since the last active day *before* it, null on the user's first day).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW = "New"
RETAINED = "Retained"
RESURRECTED = "Resurrected"
CHURNED = "Churned"
STALE = "Stale"
STATES = (NEW, RETAINED, RESURRECTED, CHURNED, STALE)
ACTIVE_STATES = (NEW, RETAINED, RESURRECTED)

# The weekly lookback window covers yesterday and the seven days before it.
WEEKLY_GAP = 8

# Inactivity triggers a state transition only after exactly these numbers of days.
INACTIVE_TRANSITION_DAYS = (1, 2, WEEKLY_GAP + 1)

# A *state code* fully determines a day's states: 2 * gap, plus 1 if active. A null gap is encoded
# as 0, and all gaps greater than WEEKLY_GAP are equivalent.
N_STATE_CODES = 2 * (WEEKLY_GAP + 2)


def daily_state(active: Column, gap: Column) -> Column:
    """Return the state based on activity on the current and previous day."""
    return (
        F.when(gap.isNull(), NEW)
        .when(gap == 1, F.when(active, RETAINED).otherwise(CHURNED))
        .otherwise(F.when(active, RESURRECTED).otherwise(STALE))
    )


def weekly_state(active: Column, gap: Column) -> Column:
    """Return the state based on the past week's activity. Retained becomes Stale, never Churned."""
    return (
        F.when(gap.isNull(), NEW)
        .when(gap <= WEEKLY_GAP, RETAINED)
        .otherwise(F.when(active, RESURRECTED).otherwise(STALE))
    )


def decode_states(state_code: Column) -> list[Column]:
    """Decode a state code into daily and weekly states, both null before the first active day."""
    active = state_code % 2 == 1
    gap = F.nullifzero(F.shiftright(state_code, 1))
    return [
        F.when(state_code > 0, rule(active, gap))
        for rule in (daily_state, weekly_state)
    ]
