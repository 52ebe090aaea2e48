"""Add up and print quantities."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    format_string,
    instr,
    lit,
    octet_length,
    regexp_replace,
    rint,
    struct,
    substring_index,
    when,
    zeroifnull,
)

MILLION = 1e6

# The type of a packed ``Amount``.
AMOUNT_TYPE = "struct<value: double, trillionths: decimal(38,0), rest: double>"

# From this size on, every double is a whole number.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52

# Between these sizes a cast prints a double without an exponent, and far faster than a format does.
_PLAIN_FROM, _PLAIN_BELOW = 1e-3, 1e7


def zero_if_null(value: Column | str) -> Column:
    """``value``, with 0 for null."""
    return coalesce(value, lit(0.0))


def total(value: Column | str) -> Column:
    """The sum of a group's values, 0 if it has none."""
    return zero_if_null(F.sum(value))


def sum_quantities(quantity: Column | str) -> Column:
    """The sum of a group's quantities, 0 if it has none, and the same in any row order.

    A plain sum of doubles depends on the order in which tasks finish, and a last-digit difference
    is enough to tip a comparison of demand with supply. Whole millionths add up exactly, to a
    total of nine billion units. Whatever a quantity holds beyond them is added separately.
    """
    quantity = col(quantity) if isinstance(quantity, str) else quantity
    countable = F.abs(quantity) < _INTEGRAL_DOUBLE_THRESHOLD / MILLION
    millionths = when(countable, rint(quantity * MILLION)).otherwise(0.0)
    return total(millionths) / MILLION + total(quantity - millionths / MILLION)


@dataclass(frozen=True, eq=False)
class Amount:
    """A quantity in two terms, for running sums in which 0.1 and 0.2 use up 0.3 with nothing short.

    Attributes:
        trillionths: Its first twelve decimals as a whole number, which adds up exactly.
        rest: What that number cannot hold, as a double: the further decimals, or all of a quantity
            of 10^15 or more. So no quantity is cut or capped.
    """

    trillionths: Column
    rest: Column

    @classmethod
    def of(cls, quantity: Column | str) -> Amount:
        """Split a double. Null counts as 0."""
        held = zeroifnull(zero_if_null(quantity).try_cast("decimal(27,12)"))
        scale = lit(10**12).cast("decimal(13,0)")
        return cls(
            (held * scale).cast("decimal(38,0)"),
            zero_if_null(quantity) - held.cast("double"),
        )

    @classmethod
    def unpack(cls, name: str) -> Amount:
        """Read a column that holds a ``packed`` amount. Null counts as 0."""
        return cls(zeroifnull(f"{name}.trillionths"), zero_if_null(f"{name}.rest"))

    @property
    def value(self) -> Column:
        """The nearest double. Reading it from text rounds once, where dividing rounds twice."""
        return (
            concat(self.trillionths.cast("string"), lit("e-12")).cast("double")
            + self.rest
        )

    @property
    def packed(self) -> Column:
        """One column that keeps both terms, and that sorts and compares by size."""
        return struct(self.value, self.trillionths, self.rest).cast(AMOUNT_TYPE)

    def total(self, window: WindowSpec | None = None) -> Amount:
        """The sum over a group, or over ``window``."""
        sums = F.sum(self.trillionths), F.sum(self.rest)
        return Amount(*[term.over(window) if window else term for term in sums])

    def __add__(self, other: Amount) -> Amount:
        return Amount(self.trillionths + other.trillionths, self.rest + other.rest)

    def __sub__(self, other: Amount) -> Amount:
        return Amount(self.trillionths - other.trillionths, self.rest - other.rest)


def round_up(value: Column) -> Column:
    """The next whole number as a double, also beyond the range of a 64-bit integer."""
    return when(
        F.abs(value) < _INTEGRAL_DOUBLE_THRESHOLD, ceil(value).cast("double")
    ).otherwise(value)


def format_integer(value: Column) -> Column:
    """``value`` in plain digits, rounded half to even: 2.5 gives ``2`` and 3.5 gives ``4``."""
    whole = rint(value)
    digits = substring_index(whole.cast("string"), ".", 1)
    return when(F.abs(whole) < _PLAIN_BELOW, digits).otherwise(
        format_string("%.0f", whole)
    )


def format_decimal(value: Column) -> Column:
    """``value`` with a point, one to six decimals and no exponent: ``10.0``, ``2.25``."""
    six_decimals = coalesce(
        value.try_cast("decimal(38,6)").cast("string"),
        when(value.isNotNull(), format_string("%.6f", value)),
    )
    text = value.cast("double").cast("string")
    size = F.abs(value)
    decimals = octet_length(text) - instr(text, ".")
    fits = (decimals <= 6) & (size >= _PLAIN_FROM) & (size < _PLAIN_BELOW)
    return when(fits, text).otherwise(regexp_replace(six_decimals, r"0{1,5}\z", ""))
