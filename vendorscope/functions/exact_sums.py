"""Exact sums of doubles, independent of row order and partitioning, and mergeable.

Every double is a whole number on a fixed binary scale.  It is cut into five digits of 24
bits, and the digits are summed as longs, which hold 2**39 values.  One scale serves all
values from a millionth to 10**14; others get a scale of their own and are grouped by it, so
a key has one partial row unless its values are extreme.  The digits of all scales then
give the exact total, taken to the nearest double.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 24
_DIGITS = 5
# The usual scale starts at 2**-72.  Infinity stands one digit above all doubles.
_USUAL, _INFINITE = -3, 45
_BASE = 1 << _BITS

_MERGE = {"count": "sum", "min": "min", "max": "max"}


def _digit(value: str, number: int) -> str:
    """SQL for one digit, from -2**23 to 2**23, of a whole number held by a double."""
    part = f"rint({value} * {2.0 ** (-_BITS * number)!r}D)"
    above = f"rint({value} * {2.0 ** (-_BITS * (number + 1))!r}D)"
    return f"CAST({part} - {above} * {float(_BASE)}D AS BIGINT)"


@dataclasses.dataclass(frozen=True)
class Tally:
    """Exact sums and counts per key, in mergeable partial rows.

    ``sums`` maps names to SQL expressions of doubles; nulls are left out.  ``others`` maps
    names to ``(how, expression)`` with ``count``, ``min`` or ``max``.
    """

    keys: tuple[str, ...]
    sums: Mapping[str, str]
    others: Mapping[str, tuple[str, str]] = dataclasses.field(default_factory=dict)

    def partial(self, rows: DataFrame) -> DataFrame:
        """Partial rows of ``rows``: one per key and set of scales."""
        others = {name: f"{expression} AS `{name}`" for name, (_, expression) in self.others.items()}
        values = rows.selectExpr(*self.keys, *others.values(), *[f"{x} AS `{name}`" for name, x in self.sums.items()])
        scales = [
            f"CASE WHEN `{x}` IS NULL OR abs(`{x}`) < {2.0 ** 47!r}D AND `{x}` * {2.0 ** 72!r}D = rint(`{x}` * {2.0 ** 72!r}D) "
            f"THEN {_USUAL} WHEN abs(`{x}`) = double('Infinity') THEN {_INFINITE} "
            f"ELSE CAST(floor((floor(log2(abs(`{x}`))) - 54) / {_BITS}) AS INT) END AS `{x}_at`"
            for x in self.sums
        ]
        scaled = [
            f"CASE `{x}_at` WHEN {_USUAL} THEN `{x}` * {2.0 ** 72!r}D WHEN {_INFINITE} THEN signum(`{x}`) "
            f"ELSE `{x}` * pow(2D, -12 * `{x}_at`) * pow(2D, -12 * `{x}_at`) END AS `{x}`"
            for x in self.sums
        ]
        placed = values.selectExpr("*", *scales).selectExpr(
            *self.keys, *self.others, *[f"`{x}_at`" for x in self.sums], *scaled
        )
        digits = [f"sum({_digit(f'`{x}`', d)}) AS `{x}_{d}`" for x in self.sums for d in range(_DIGITS)]
        counts = [f"count(`{x}`) AS `{x}_n`" for x in self.sums]
        others = [f"{how}(`{name}`) AS `{name}`" for name, (how, _) in self.others.items()]
        return self._grouped(placed, [*digits, *counts, *others])

    def merge(self, partials: DataFrame) -> DataFrame:
        """Partial rows of several tables, united, with one again per key and set of scales."""
        names = [f"{x}_{part}" for x in self.sums for part in (*range(_DIGITS), "n")]
        others = [f"{_MERGE[how]}(`{name}`) AS `{name}`" for name, (how, _) in self.others.items()]
        return self._grouped(partials, [*[f"sum(`{name}`) AS `{name}`" for name in names], *others])

    def _grouped(self, rows: DataFrame, measures: list[str]) -> DataFrame:
        return rows.groupBy(*self.keys, *[f"{x}_at" for x in self.sums]).agg(*map(F.expr, measures))

    def totals(self, partials: DataFrame) -> DataFrame:
        """One row per key: each sum (null over no values) with its count ``<name>_n``, and the others."""
        usual = [
            f"sum(`{x}_{d}`) FILTER (WHERE `{x}_at` = {_USUAL}) AS `{x}_{d}`" for x in self.sums for d in range(_DIGITS)
        ]
        digits = {x: f"array({', '.join(f'`{x}_{d}`' for d in range(_DIGITS))}) AS digits" for x in self.sums}
        extreme = [
            f"collect_list(struct(`{x}_at` AS at, {digits[x]})) FILTER (WHERE `{x}_at` != {_USUAL}) AS `{x}`" for x in self.sums
        ]
        counts = [f"sum(`{x}_n`) AS `{x}_n`" for x in self.sums]
        others = [f"{_MERGE[how]}(`{name}`) AS `{name}`" for name, (how, _) in self.others.items()]
        united = partials.groupBy(*self.keys).agg(*map(F.expr, [*usual, *extreme, *counts, *others]))
        every = {x: F.expr(f"concat(`{x}`, array(struct({_USUAL} AS at, {digits[x]})))") for x in self.sums}
        parts = united.withColumns({x: F.when(~F.expr(_is_short(x)), every[x]) for x in self.sums})
        carried = parts.withColumns({x: F.when(F.col(x).isNotNull(), _carried(x)) for x in self.sums})
        doubles = {
            x: F.when(F.col(f"{x}_n") == 0, None).when(F.col(x).isNull(), _short_double(x)).otherwise(_nearest_double(x))
            for x in self.sums
        }
        return carried.withColumns(doubles).drop(*[f"{x}_{d}" for x in self.sums for d in range(_DIGITS)])


def _is_short(name: str) -> str:
    """SQL for whether :func:`_short_double` can take a sum: the usual scale only, and digits that fit two longs."""
    return f"size(`{name}`) = 0 AND `{name}_n` < {1 << 15} AND abs(coalesce(`{name}_4`, 0L)) < {1 << 13}"


def _short_double(name: str) -> Column:
    """The double nearest to summed digits of the usual scale, in plain arithmetic on longs.

    Nearly all sums take this way, as the array functions of the general one cost far more a row.
    The total is ``high * 2**48 + low`` with ``low`` from -2**47 to 2**47.  A ``high`` that a double
    cannot hold leaves ``low`` only to decide ties, so half a unit with its sign stands for it.
    """
    lower = f"(`{name}_1` * {_BASE} + `{name}_0`)"
    carry = f"shiftright({lower} + {1 << 47}, 48)"
    low = f"({lower} - shiftleft({carry}, 48))"
    high = f"((`{name}_4` * {_BASE} + `{name}_3`) * {_BASE} + `{name}_2` + {carry})"
    top = f"shiftright({high}, {_BITS})"
    return F.expr(
        f"CASE WHEN abs({high}) <= {1 << 53} THEN ({high} * {2.0 ** 48!r}D + {low}) * {2.0 ** -72!r}D "
        f"ELSE ({top} * {float(_BASE)}D + ({high} - shiftleft({top}, {_BITS}) + signum({low}) / 2)) * {2.0 ** -24!r}D END"
    )


def _carried(parts: str) -> Column:
    """The total of digits on several scales: its own digits, the lowest first, and the scale of the lowest."""
    low = f"array_min(transform(`{parts}`, part -> part.at))"
    high = f"array_max(transform(`{parts}`, part -> part.at)) + {_DIGITS + 2}"
    summed = f"aggregate(`{parts}`, state.carry, (total, part) -> total + coalesce(get(part.digits, at - part.at), 0L))"
    rounded = f"(pmod(total + {_BASE // 2}, {_BASE}) - {_BASE // 2})"
    # The inner array holds the sum at this place, so that it is computed once.
    step = (
        f"element_at(transform(array({summed}), total -> struct((total - {rounded}) div {_BASE} AS carry, "
        f"concat(state.digits, array({rounded})) AS digits)), 1)"
    )
    start = "struct(0L AS carry, CAST(array() AS ARRAY<BIGINT>) AS digits)"
    return F.expr(
        f"struct({low} AS at, aggregate(sequence({low}, {high}), {start}, (state, at) -> {step}).digits AS digits)"
    )


def _nearest_double(total: str) -> Column:
    """The double nearest to carried digits.

    The four digits from the highest one that is not 0 hold more than a double can; what lies
    below only decides ties, so half a unit with its sign stands for it.
    """
    digits = f"`{total}`.digits"
    top = f"array_max(transform({digits}, (digit, i) -> if(digit = 0, -1, i)))"
    digit = lambda below: f"coalesce(get({digits}, top - {below}), 0L)"
    rest = f"coalesce(signum(try_element_at(filter(slice({digits}, 1, greatest(top - 3, 0)), digit -> digit != 0), -1)), 0D)"
    leading = f"({digit(0)} * {_BASE} + {digit(1)}) * {float(_BASE) ** 2!r}D"
    following = f"(({digit(2)} * {_BASE} + {digit(3)}) + {rest} / 2)"
    scale = f"pow(2D, 12 * (`{total}`.at + top - 3))"
    return F.expr(
        f"element_at(transform(array({top}), top -> if(top < 0, 0D, ({leading} + {following}) * {scale} * {scale})), 1)"
    )


def round_cents(value: "str | Column") -> Column:
    """Two decimals: the double times 100, rounded half-to-even to a whole number, over 100 (1.015 gives 1.01)."""
    return F.rint((F.col(value) if isinstance(value, str) else value) * F.lit(100.0)) / F.lit(100.0)


def mean_cents(name: str) -> Column:
    """Mean of a tallied sum to two decimals; null over no values."""
    return round_cents(F.when(F.col(f"{name}_n") > 0, F.col(name) / F.col(f"{name}_n")))


def exact_mean_cents(name: str) -> Column:
    """Mean of a tallied sum to two decimals with exact ties (203 over 200 gives 1.02); null over no values.

    Looks on which side of the middle between two hundredths the exact mean lies, in products
    that are whole or have few digits, as those of days or quantities do.
    """
    total, count = F.col(name), F.col(f"{name}_n").cast("double")
    lower = F.rint(total / count * 100 - 0.5)
    side = F.signum(total * 200 - (lower * 2 + 1) * count)
    cents = F.when(side > 0, lower + 1).when(side < 0, lower).otherwise(lower + F.pmod(lower, F.lit(2.0)))
    return F.when(count > 0, cents / 100)
