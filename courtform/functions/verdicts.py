"""Point-spread rounding and display formatting for games and predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, format_string, lit, rint, when

# User-facing message templates.
PREDICTION_TEMPLATE = (
    "I predict the %s will beat the %s by %.1f points using the %s model!"
)
FIXTURE_TEMPLATE = "%s vs. %s at %s on %s, %s"

# Treat values this close to a rounding midpoint as ties, so floating-point summation order cannot
# change the result.
_HALF_TOLERANCE = 1e-9


def point_spread(prediction: Column) -> Column:
    """Round a spread to one decimal place (half to even), normalizing negative zero."""
    tenths = prediction * 10
    midpoint = floor(tenths) + 0.5
    snapped = when(
        F.abs(tenths - midpoint) <= 10 * _HALF_TOLERANCE, midpoint
    ).otherwise(tenths)
    return rint(snapped) / 10 + 0.0


def winner(spread: Column, home_team: Column, away_team: Column) -> Column:
    """Return the home team if the rounded spread is positive, otherwise the away team.

    Returns null if the spread is null.
    """
    return when(spread > 0, home_team).when(spread <= 0, away_team)


def prediction_message(
    winning_team: Column, losing_team: Column, spread: Column, model: Column
) -> Column:
    """Format the response to a prediction request; null if the spread is null."""
    message = format_string(
        PREDICTION_TEMPLATE, winning_team, losing_team, F.abs(spread), model
    )
    return when(spread.isNotNull(), message)


def fixture_label(
    away: str, home: str, start_time: str, weekday: str, day: str
) -> Column:
    """Format a game's display label from the named columns, rendering nulls as ``None``."""
    parts = [
        coalesce(column, lit("None"))
        for column in (away, home, start_time, weekday, day)
    ]
    return format_string(FIXTURE_TEMPLATE, *parts)
