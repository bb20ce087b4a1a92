"""Spending trend computed from a card's history. Use this as a template for custom per-group aggregations."""

from math import fsum

from featureworks.operators.histories import Measures


def spending_trend(days: list[int | None], amounts: list[float | None]) -> Measures:
    """Return a history's ``length``, its ``last_amount`` and the least-squares ``slope`` of amount against day."""
    return combine_spending([summarise_spending(days, amounts)])


def summarise_spending(days: list[int | None], amounts: list[float | None]) -> Measures:
    """Compute a partial aggregate over consecutive transactions, to be merged by :func:`combine_spending`."""
    pairs = [pair for pair in zip(days, amounts, strict=True) if None not in pair]
    mean_day = sum(day for day, _ in pairs) / max(len(pairs), 1)
    mean_amount = fsum(amount for _, amount in pairs) / max(len(pairs), 1)
    return {
        "length": len(days),
        "last_amount": _last_non_null(amounts),
        "pairs": len(pairs),
        "mean_day": mean_day,
        "mean_amount": mean_amount,
        "day_spread": fsum((day - mean_day) ** 2 for day, _ in pairs),
        "joint_spread": fsum(
            (day - mean_day) * (amount - mean_amount) for day, amount in pairs
        ),
    }


def combine_spending(pieces: list[Measures]) -> Measures:
    """Merge chronologically ordered partial aggregates into the trend metrics for the full history."""
    pair_count = max(sum(summary["pairs"] for summary in pieces), 1)
    mean_day = (
        fsum(summary["pairs"] * summary["mean_day"] for summary in pieces) / pair_count
    )
    mean_amount = (
        fsum(summary["pairs"] * summary["mean_amount"] for summary in pieces)
        / pair_count
    )
    day_sum_squares = sum_cross_products = 0.0
    for summary in pieces:
        day_delta = summary["mean_day"] - mean_day
        amount_delta = summary["mean_amount"] - mean_amount
        day_sum_squares += summary["day_spread"] + summary["pairs"] * day_delta**2
        sum_cross_products += (
            summary["joint_spread"] + summary["pairs"] * day_delta * amount_delta
        )
    return {
        "length": sum(summary["length"] for summary in pieces),
        "last_amount": _last_non_null([summary["last_amount"] for summary in pieces]),
        "slope": sum_cross_products / day_sum_squares if day_sum_squares else None,
    }


def _last_non_null(values: list[float | None]) -> float | None:
    return next((value for value in reversed(values) if value is not None), None)
