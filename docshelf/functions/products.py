"""Column expressions for catalog business rules: price ordering, ratings and price history."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_price(price_col: str = "current_price") -> Column:
    """Return the price sort key. NaN becomes null, since Spark sorts NaN above every number."""
    return F.expr(f"nanvl({price_col}, NULL)")


def price_desc_order() -> list[Column]:
    """Return sort columns for price descending, nulls last, with id as a tiebreaker."""
    return [sort_price().desc_nulls_last(), F.col("id")]


def rating(stars_col: str = "stars") -> Column:
    """Return a review's star rating if it is between 1 and 5, otherwise null."""
    return F.expr(f"CASE WHEN {stars_col} BETWEEN 1 AND 5 THEN {stars_col} END")


def department(category_col: str = "category_name") -> Column:
    """Return the category name up to the first comma."""
    return F.substring_index(category_col, ",", 1)


def sorted_price_history(history_col: str = "price_history") -> Column:
    """Return entries with a date and a finite price, sorted by date and then array position."""
    return F.expr(f"""sort_array(filter(
        transform({history_col}, (entry, place) ->
            named_struct('since', entry.since, 'place', place, 'price', entry.price)),
        entry -> entry.since IS NOT NULL AND abs(entry.price) < double('Infinity')))""")


def price_as_of(prices: str, as_of_date: str) -> Column:
    """Binary search :func:`sorted_price_history` for the price in effect on ``as_of_date``."""
    probe = "begun + shiftleft(1, bit)"
    return F.expr(f"""aggregate(
        sequence(length(bin(array_size({prices}))) - 1, 0), 0,
        (begun, bit) -> if(get({prices}, {probe} - 1).since <= {as_of_date}, {probe}, begun),
        begun -> get({prices}, begun - 1).price)""")
