"""Quality rules learned as an ordered decision list.

Sequential covering looks for one rule at a time.  A rule is a conjunction of
thresholds on text statistics, such as ``symbol_share > 0.05``.  It is grown on
two thirds of the labelled rows by the condition with the highest information
gain, cut back on the other third, and the rows it covers are set aside before
the next rule is sought.  The list becomes one conditional expression, so Spark
evaluates it inside its generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Rejects a row when all its conditions (statistic, ">" or "<=", threshold) hold."""
    conditions: tuple[tuple[str, str, float], ...]

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        hit = np.ones(len(rows), bool)
        for name, sign, threshold in self.conditions:
            above = rows[name].to_numpy() > threshold
            hit &= above if sign == ">" else ~above
        return hit

    def __str__(self) -> str:
        return " and ".join(f"{name} {sign} {threshold:.6g}" for name, sign, threshold in self.conditions)


def _best_condition(rows: pd.DataFrame, bad: np.ndarray, cuts: dict[str, np.ndarray]):
    """The condition with the highest FOIL gain over the rows a rule covers so far."""
    n_bad, n_all = bad.sum(), len(bad)
    before, best = np.log2(n_bad / n_all), (1e-9, None)
    for name, edges in cuts.items():
        bins = np.searchsorted(edges, rows[name].to_numpy(), side="left")
        all_below = np.cumsum(np.bincount(bins, minlength=len(edges) + 1))[:-1]
        bad_below = np.cumsum(np.bincount(bins, bad, minlength=len(edges) + 1))[:-1]
        for sign, p, n in (("<=", bad_below, all_below), (">", n_bad - bad_below, n_all - all_below)):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(p > 0, p * (np.log2(p / n) - before), 0.0)
            if len(gain) and gain.max() > best[0]:
                best = gain.max(), (name, sign, float(edges[gain.argmax()]))
    return best[1]


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, max_rules: int = 16, max_conditions: int = 4,
                min_precision: float = 0.9, min_covered: int = 5, n_cuts: int = 128) -> list[Rule]:
    """Learn ordered rejection rules from statistics and a mark of the bad rows.

    A rule is kept if at least ``min_precision`` of the rows it covers in the pruning
    third are bad, and it covers ``min_covered`` bad rows overall.  Without bad rows, or
    without good ones, the list is empty and rejects nothing.
    """
    bad = np.asarray(bad, bool)
    rows, rules = rows.reset_index(drop=True), []
    if bad.all() or not bad.any():
        return rules
    cuts = {}
    for name in rows:
        values = np.unique(np.quantile(rows[name], np.linspace(0, 1, n_cuts), method="nearest"))
        cuts[name] = (values[1:] + values[:-1]) / 2
    prune = np.arange(len(rows)) % 3 == 2
    left = np.ones(len(rows), bool)
    while len(rules) < max_rules and bad[left & ~prune].any():
        conditions: list[tuple[str, str, float]] = []
        inside = left & ~prune
        while len(conditions) < max_conditions and not bad[inside].all():
            found = _best_condition(rows[inside], bad[inside], cuts)
            if found is None:
                break
            conditions.append(found)
            inside = inside & Rule((found,)).covers(rows)

        def worth(length: int) -> float:
            hit = Rule(tuple(conditions[:length])).covers(rows) & left & prune
            return (bad[hit].sum() + 1) / (hit.sum() + 2)

        if not conditions:
            break
        rule = Rule(tuple(conditions[:max(range(1, len(conditions) + 1), key=worth)]))
        hit = rule.covers(rows) & left
        tested = hit & prune
        if bad[hit].sum() < min_covered or bad[hit].mean() < min_precision or (
                tested.any() and bad[tested].mean() < min_precision):
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fired_rule(rules: list[Rule], statistic=F.col) -> Column:
    """The text of the first rule a row meets, or NULL: one ordered conditional expression.

    ``statistic`` maps a statistic's name to its column.
    """
    chain = F
    for rule in rules:
        met = F.lit(True)
        for name, sign, threshold in rule.conditions:
            above = statistic(name) > F.lit(threshold)
            met = met & (above if sign == ">" else ~above)
        chain = chain.when(met, F.lit(str(rule)))
    return F.lit(None).cast("string") if chain is F else chain
