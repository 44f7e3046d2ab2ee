"""Mixing sources to target weights by entropy balancing.

A mix gives every document a rate, the expected number of times it is taken.  Among all rates that
meet the token targets of the sources, and target means of further columns if any, those closest to
taking each word once (in relative entropy) have the form exp(source multiplier + column
multipliers * columns).  The multipliers solve a convex dual problem; each Newton step is one
distributed aggregation with one row per source.  Rates are then rounded to whole copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
# Documents per source, at most, that are rounded first as the longest, and about as many that settle
# what rounding the others left over.
SETTLING = 256
STEPS = 40
# By how much the words of the mix may miss column means, and those of a source its target.
TOLERANCE = 1e-6
SOURCE_TOLERANCE = 1e-9


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES
) -> dict[str | None, float]:
    """Words each source gives to a mix as large as all sources together.

    Sources in code point order, null last, weigh ``weights`` in turn.  A target stops at ``most``
    times its source's size; the excess is shared among the others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, total = set(order), float(sum(sizes.values()))
    while left:
        share = total / math.fsum(weight[s] for s in left)
        full = {s for s in left if share * weight[s] > most * sizes[s]}
        if not full:
            return targets | {s: share * weight[s] for s in left}
        targets |= {s: float(most * sizes[s]) for s in full}
        total -= math.fsum(targets[s] for s in full)
        left -= full
    return targets


def _rate(multiplier, columns: Sequence[str], slopes: Sequence[float], most: float):
    tilt = multiplier
    for column, slope in zip(columns, slopes, strict=True):
        tilt = tilt + F.col(column) * float(slope)
    return F.least(F.exp(tilt), F.lit(float(most)))


def balance(
    sized: DataFrame, targets: dict[str | None, float], means: dict[str, float], most: float = MOST_COPIES,
) -> tuple[dict[str | None, float], dict[str, float]]:
    """Multipliers (of sources, of columns) whose rates meet the targets.

    ``sized`` has a row per document: ``source``, ``size`` (words) and the columns of ``means``,
    whose mean over all words of the mix is to reach the given value.  Newton's method starts from
    taking every word once, and meets the targets of the sources before it turns to the columns.
    """
    sources, columns = list(targets), list(means)
    spark = sized.sparkSession
    aim = np.array([targets[s] for s in sources])
    n = len(sources)
    start = np.where(aim > 0, 0.0, np.log(1e-20))
    if columns:
        start = np.array(list(balance(sized, targets, {}, most)[0].values()))
    values = np.concatenate([start, np.zeros(len(columns))])
    centred = sized.select("source", "size", *((F.col(c) - F.lit(float(m))).alias(c) for c, m in means.items()))
    for _ in range(STEPS):
        known = spark.createDataFrame(
            [(s, float(v)) for s, v in zip(sources, values[:n], strict=True)], "named string, multiplier double"
        )
        rate = _rate(F.col("multiplier"), columns, values[n:], most)
        words = F.col("size") * rate
        free = F.when(rate < most, words).otherwise(0.0)
        sums = {"words": words, "free": free}
        sums |= {f"words {c}": words * F.col(c) for c in columns}
        sums |= {f"free {c}": free * F.col(c) for c in columns}
        sums |= {f"free {c} {d}": free * F.col(c) * F.col(d) for c in columns for d in columns}
        rows = (
            centred.join(known, F.col("source").eqNullSafe(F.col("named")))
            .groupBy("source").agg(*(F.sum(v).alias(k) for k, v in sums.items())).collect()
        )
        by = {r["source"]: r for r in rows}
        of = lambda key: np.array([by[s][key] if s in by else 0.0 for s in sources])
        gradient = np.concatenate([of("words") - aim, [of(f"words {c}").sum() for c in columns]])
        allowed = np.concatenate([SOURCE_TOLERANCE * np.maximum(aim, 1), np.full(len(columns), TOLERANCE * max(aim.sum(), 1))])
        if (np.abs(gradient) <= allowed).all():
            break
        # Sources only bend their own multiplier, so the one system to solve is as small as ``columns``.
        bend = np.where(of("free") > 0, of("free"), 1.0)
        across = np.array([of(f"free {c}") for c in columns]).reshape(len(columns), n)
        curve = np.array([[of(f"free {c} {d}").sum() for d in columns] for c in columns]).reshape((len(columns),) * 2)
        curve = curve + np.eye(len(columns)) * 1e-9 * max(aim.sum(), 1) - across / bend @ across.T
        tilt = np.linalg.solve(curve, gradient[n:] - across / bend @ gradient[:n])
        step = np.clip(np.concatenate([(gradient[:n] - tilt @ across) / bend, tilt]), -1, 1)
        # A source that is taken ``most`` times throughout has no bend: its rate is scaled to the target.
        full = np.flatnonzero((of("free") == 0) & (gradient[:n] > 0) & (aim > 0))
        step[full] = np.log(of("words")[full] / aim[full])
        if not columns:
            values[full] = np.log(most)
        values = values - step
    # Rounded, so that the order in which tasks add up does not show.
    values = values.round(10)
    return dict(zip(sources, values[:n].tolist(), strict=True)), dict(zip(columns, values[n:].tolist(), strict=True))


def settle(units: list[tuple[int, float, int, float]], most: int) -> list[int]:
    """Copies for documents (size, chance, rows alike, rate), longest first: each makes up for what
    those before it took too much or too little, so about half of the shortest is left over."""
    copies, owed = [0] * len(units), 0.0
    for i in sorted(range(len(units)), key=lambda i: (-units[i][0], units[i][1])):
        size, _, rows, rate = units[i]
        owed += rate * size * rows
        copies[i] = min(max(math.floor(owed / (size * rows) + 0.5), 0), most)
        owed -= float(copies[i]) * size * rows
    return copies


def mix_sources(
    documents: DataFrame, size: Column, key: str = "doc_id", source: str = "source",
    weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES, means: dict[str, float] | None = None,
    output: str = "mix",
) -> DataFrame:
    """``documents`` with a column ``output``: how often the mix takes each of them.

    ``output`` is a struct of ``size`` (the value of ``size``, in words), ``source_size`` and
    ``target`` (words of the source, and words the mix is to take from it, see
    ``source_targets``), ``rate`` (expected copies) and ``copies`` (0 to ``most``).  ``means`` gives
    numeric columns the mean over all words of the mix that they are to reach.

    The longest documents of a source are rounded first; the others then share what the target still
    lacks.  They are rounded up or down by a hash of id and size, so reruns agree, except for about
    ``SETTLING`` that are rounded last and together, so that the source's words come close to the
    target.  Documents without words are not copied.  A null source is a source of its own.  Totals
    per source and the sizes of its longest and last documents reach the driver.
    """
    means = means or {}
    spark = documents.sparkSession
    hashed = F.xxhash64(F.col("mix_key"), F.col("mix_size"))
    chance = F.pmod(hashed, F.lit(1 << 52)) / float(1 << 52)
    pick = F.pmod(F.xxhash64(hashed), F.lit(1 << 52)) / float(1 << 52)
    # The documents' own columns travel as one, so that their names are free.
    placed = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("mix_row"), F.col(key).alias("mix_key"),
        F.col(source).alias("mix_from"), F.coalesce(size, F.lit(0)).cast("long").alias("mix_size"), *means,
    ).withColumn("mix_chance", chance)
    sized = placed.select(
        F.col("mix_from").alias("source"), F.col("mix_size").alias("size"), "mix_size", "mix_chance", pick.alias("pick"), *means
    ).checkpoint()

    bits = F.length(F.bin("mix_size"))
    classes = sized.groupBy("source", bits.alias("bits")).agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()
    sizes: dict[str | None, int] = {}
    counts: dict[str | None, int] = {}
    # The longest documents of a source have at least so many binary digits in their size.
    long: dict[str | None, int] = {}
    for r in sorted(classes, key=lambda r: -r["bits"]):
        s = r["source"]
        sizes[s], counts[s] = sizes.get(s, 0) + r["size"], counts.get(s, 0) + r["n"]
        if counts[s] <= SETTLING:
            long[s] = r["bits"]
    targets = source_targets(sizes, weights, most)
    multipliers, slopes = balance(sized, targets, means, most)

    def rated(table: DataFrame, source_column: str, factors: dict[str | None, float]) -> DataFrame:
        rows = [(s, sizes[s], targets[s], multipliers[s], SETTLING / counts[s], long.get(s, 99), factors.get(s, 1.0)) for s in targets]
        plan = spark.createDataFrame(
            rows, "mix_source string, mix_source_size long, mix_target double, mix_multiplier double,"
            " mix_settling double, mix_long int, mix_factor double",
        )
        tilt = _rate(F.col("mix_multiplier"), [f"mix_mean_{c}" for c in means], [slopes[c] for c in means], most)
        for c, mean in means.items():
            table = table.withColumn(f"mix_mean_{c}", F.col(c) - F.lit(float(mean)))
        copies = F.floor(F.least(tilt * F.col("mix_factor"), F.lit(float(most))) + F.col("mix_chance")).cast("int")
        return (
            table.join(plan, F.col(source_column).eqNullSafe(F.col("mix_source")))
            .withColumn("mix_rate", tilt)
            .withColumn("mix_copies", F.when(F.col("mix_size") > 0, F.least(copies, F.lit(most))).otherwise(0))
        )

    def units(table: DataFrame) -> dict[str | None, list[tuple[int, float, int, float]]]:
        found: dict[str | None, list[tuple[int, float, int, float]]] = {s: [] for s in targets}
        alike = table.where("size > 0").groupBy("source", "size", "mix_chance")
        for r in alike.agg(F.count("*").alias("n"), F.avg("mix_rate").alias("rate")).collect():
            found[r["source"]].append((r["size"], r["mix_chance"], r["n"], r["rate"]))
        return found

    def words(table: DataFrame, rate: str) -> dict[str | None, float]:
        return {r["source"]: r["n"] for r in table.groupBy("source").agg(F.sum(F.col(rate) * F.col("size")).alias("n")).collect()}

    decided: list[tuple[str | None, int, float, int]] = []
    needed = dict(targets)

    def decide(found: dict[str | None, list[tuple[int, float, int, float]]]) -> None:
        for s, documents_of in found.items():
            for (length, chance_of, n, _), copies in zip(documents_of, settle(documents_of, most), strict=True):
                decided.append((s, length, chance_of, copies))
                needed[s] -= copies * length * n

    is_long = bits >= F.col("mix_long")
    first = rated(sized, "source", {})
    decide(units(first.where(is_long)))
    expected = words(first.where(~is_long), "mix_rate")
    factors = {s: max(needed[s], 0.0) / n for s, n in expected.items() if n}
    rest = rated(sized, "source", factors).where(~is_long)
    for s, n in words(rest.where(F.col("pick") >= F.col("mix_settling")), "mix_copies").items():
        needed[s] -= n
    last = units(rest.where(F.col("pick") < F.col("mix_settling")))
    for s, found in last.items():
        rate = min(max(needed[s] / max(sum(u[0] * u[2] for u in found), 1), 0.0), most)
        last[s] = [(*u[:3], rate) for u in found]
    decide(last)

    settled = spark.createDataFrame(decided, "mix_of string, mix_length long, mix_by double, mix_settled int")
    same = (
        F.col("mix_source").eqNullSafe(F.col("mix_of")) & (F.col("mix_size") == F.col("mix_length"))
        & (F.col("mix_chance") == F.col("mix_by"))
    )
    # At most a few hundred short rows per source, so the documents themselves need not move.
    final = rated(placed, "mix_from", factors).join(F.broadcast(settled), same, "left")
    final = final.withColumn("mix_copies", F.coalesce("mix_settled", "mix_copies"))
    kept = [F.col("mix_row")[c].alias(c) for c in documents.columns if c != output]
    result = F.struct(
        *(F.col(f"mix_{name}").alias(name) for name in ("size", "source_size", "target", "rate", "copies"))
    )
    return final.select(*kept, result.alias(output))
