"""Column expressions over texts and arrays, made of built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Combine = Callable[[Column, Column], Column]


def sanitize_text(text: Column | str) -> Column:
    """The text with null as empty, and with a replacement character for bytes that are no UTF-8."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once even where an array function uses it for every element."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def exclusive_scan(numbers: Column, combine: Combine) -> Column:
    """For each element, 0 combined with all earlier ones. ``combine`` is associative, like a sum or a maximum.

    Appending to an array copies it, so a long array is scanned in blocks of about the root of its length.
    """

    def in_blocks(values: Column) -> Column:
        width = F.sqrt(F.size(values)).cast("int") + 1
        return F.transform(
            F.sequence(F.lit(1), F.size(values) + 1, width),
            lambda at: F.slice(values, at, width),
        )

    def scanned(blocks: Column) -> Column:
        openings = _sequential_scan(
            F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine)),
            F.lit(0),
            combine,
        )
        return F.flatten(
            F.zip_with(
                blocks,
                openings,
                lambda block, opening: _sequential_scan(block, opening, combine),
            )
        )

    return let(let(numbers, in_blocks), scanned)


def _sequential_scan(values: Column, first: Column, combine: Combine) -> Column:
    return F.aggregate(
        values,
        F.array(first),
        lambda seen, value: F.concat(
            seen, F.array(combine(F.element_at(seen, -1), value))
        ),
        lambda seen: F.slice(seen, 1, F.size(seen) - 1),
    )
