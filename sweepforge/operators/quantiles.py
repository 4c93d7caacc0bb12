"""Exact quantiles of many columns by distributed selection.

The first pass brackets each wanted rank with approximate quantiles, whose rank error is
bounded. The next counts the values outside the brackets. A bracket that still holds many values is
narrowed the same way, by a factor of thousands per pass; once it holds few, they are fetched
and the rank is read off. Values are never sorted, shuffled or gathered in one task, and only
counters and a few values per rank reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Relative rank error of the approximate quantiles is 1 / ACCURACY. One task merges a sketch from every
#: partition, each as large as this number asks for; a coarser one costs at most another pass.
ACCURACY = 500
#: Values of one bracket that are fetched.
FEW = 5_000


@dataclass
class _Rank:
    """The order statistics ``rank`` and ``rank + 1`` (from 0), and the open bracket they may lie in."""

    value: Column
    position: float
    low: float | None = None
    high: float | None = None
    below: int = 0
    inside: int = 0
    found: dict[int, float] = field(default_factory=dict)

    @property
    def ranks(self) -> list[int]:
        return [r for r in (math.floor(self.position), math.ceil(self.position)) if r not in self.found]

    def in_bracket(self) -> Column:
        if self.low is None:
            return self.value
        return F.when((self.value > F.lit(self.low)) & (self.value < F.lit(self.high)), self.value)

    def fractions(self) -> list[float]:
        """Where to cut the bracket: on either side of the rank, further off than the error."""
        first, last = self.ranks[0] - self.below, self.ranks[-1] - self.below + 1
        return [max(0.0, first / self.inside - 2 / ACCURACY), min(1.0, last / self.inside + 2 / ACCURACY)]

    def settle(self, low: float, high: float, counts: list[int]) -> None:
        """Take a bracket whose ends were counted: values below ``low``, up to it, below ``high`` and up to that."""
        under, to_low, to_high, through = counts
        for r in self.ranks:
            if under <= r < to_low:
                self.found[r] = low
            elif to_high <= r < through:
                self.found[r] = high
            elif not to_low <= r < to_high:
                raise ArithmeticError(f"rank {r} is not between its bounds {low} and {high}")
        self.low, self.high, self.below, self.inside = low, high, to_low, max(to_high - to_low, 0)

    def result(self) -> float:
        at, low, high = self.position, math.floor(self.position), math.ceil(self.position)
        if low == high or self.found[low] == self.found[high]:
            return self.found[low]
        return (high - at) * self.found[low] + (at - low) * self.found[high]


def exact_quantiles(df: DataFrame, columns: dict, counts: dict, probabilities: list[float]) -> dict:
    """Linearly interpolated quantiles of each column, a list per name; NULLs for columns without values.

    ``columns`` maps names to DOUBLE Columns (NULL is left out, NaN not allowed) and
    ``counts`` gives how many values each has. ``df`` is read in each pass (three at
    most sizes), so it should be persisted where it is costly to compute.
    """
    ranks = {(name, p): _Rank(value, p * (counts[name] - 1), inside=counts[name])
             for name, value in columns.items() if counts[name] for p in probabilities}
    while open_ranks := [r for r in ranks.values() if r.ranks]:
        many = [r for r in open_ranks if r.inside > FEW]
        few = [r for r in open_ranks if r.inside <= FEW]
        if few:
            values = F.array(*[F.struct(F.lit(i).alias("rank"), r.in_bracket().alias("value")) for i, r in enumerate(few)])
            held = (df.select(F.explode(F.filter(values, lambda v: v["value"].isNotNull())).alias("v"))
                    .groupBy("v.rank", "v.value").count().collect())
            for i, r in enumerate(few):
                at = r.below
                for v in sorted((h for h in held if h["rank"] == i), key=lambda h: h["value"]):
                    r.found |= {k: v["value"] for k in r.ranks if at <= k < at + v["count"]}
                    at += v["count"]
        if many:
            cuts = df.agg(*[F.percentile_approx(r.in_bracket(), r.fractions(), ACCURACY).alias(f"c{i}") for i, r in enumerate(many)]).first()
            tests = [t for r, (low, high) in zip(many, cuts)
                     for t in (r.value < F.lit(low), r.value <= F.lit(low), r.value < F.lit(high), r.value <= F.lit(high))]
            counted = df.agg(*[F.count_if(t).alias(f"n{i}") for i, t in enumerate(tests)]).first()
            for i, (r, (low, high)) in enumerate(zip(many, cuts)):
                r.settle(low, high, list(counted[4 * i:4 * i + 4]))
    return {name: [ranks[name, p].result() for p in probabilities] if counts[name] else [None] * len(probabilities) for name in columns}
