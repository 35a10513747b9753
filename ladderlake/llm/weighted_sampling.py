"""Document fingerprints by consistent weighted sampling.

A document is its words with their counts as weights. For each of ``SAMPLES`` samples every
word draws two gamma variables and a shift from its own hash, which turn its weight into a
quantised level and a race time; the word that wins the race, with its level, is the sample.
Two documents agree in a sample with the probability of their generalised Jaccard similarity,
the sum of the smaller weights over the sum of the larger ones.

Everything is DataFrame functions. Words become rows only inside a task: the races are minima
over longs, so each task passes one row per document on, however long its text.

Defined results: a null text is an empty one; texts without words have an empty fingerprint,
like each other and unlike the rest; repeated rows need distinct keys to be kept apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
#: Samples that one aggregation draws together: few enough for compact generated code.
TOGETHER = 8
SPACE = r"[\x20\x09-\x0D]+"


def _race(sample: int) -> str:
    """A long whose upper half orders words by race time and whose lower half names the winner.

    ``r`` and ``c`` are Gamma(2, 1), ``b`` is uniform; ln(time) = ln c - r (level - b + 1).
    """
    unit = lambda shift, bits: (f"((shiftrightunsigned(xxhash64(word, turn, {sample}), {shift}) & {2**bits - 1}) + 0.5D)"
                                f" * {2.0**-bits!r}D")
    r = f"(-ln({unit(0, 12)} * {unit(12, 12)}))"
    c = f"(-ln({unit(24, 14)} * {unit(38, 14)}))"
    b = unit(52, 12)
    level = f"floor(log_weight / {r} + {b})"
    time = f"(ln({c}) - {r} * ({level} - {b} + 1D))"
    return f"shiftleft(cast({time} * 1000000D AS long), 24) | ((word ^ {level}) & 16777215L)"


def fingerprints(texts: DataFrame, key: str, text: str, within: str | None = None) -> DataFrame:
    """(key, samples) per row with words: an array of ``SAMPLES`` numbers.

    Where the rows are already partitioned by a column that is the same for all rows of a key,
    name it as ``within``: it comes first in the result, and nothing is shuffled again.
    """
    keys = [within, key] if within else [key]
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SPACE), lambda w: w != "")
    hashes = F.array_sort(F.transform(words, lambda w: F.xxhash64(w)))
    once = lambda value: F.explode(F.array(value))  # keeps an array from being made again per use
    ends = (texts.select(*keys, once(hashes).alias("w")).where("size(w) > 0")
            .select(*keys, "w", once(F.expr(
                "filter(sequence(1, size(w)), i -> i = size(w) OR w[i - 1] != get(w, i))")).alias("ends")))
    terms = (ends.select(*keys, "w", "ends", F.posexplode("ends").alias("i", "end"))
             .selectExpr(*[f"`{k}`" for k in keys], "w[end - 1] AS word",
                         "ln(cast(end - coalesce(get(ends, i - 1), 0) AS double)) AS log_weight"))
    turns = terms.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES // TOGETHER - 1))))
    won = turns.groupBy(*keys, "turn").agg(*[F.min(F.expr(_race(i))).alias(f"s{i}") for i in range(TOGETHER)])
    names = F.array(*[F.col(f"s{i}").bitwiseAND(F.lit(16777215)) for i in range(TOGETHER)])
    rows = won.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("turn", names.alias("names")))).alias("rows"))
    return rows.select(*keys, F.flatten("rows.names").alias("samples"))


def as_text(samples: Column) -> Column:
    return F.coalesce(F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s)), 6, "0")), ""), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """The share of samples in which two fingerprints (as text) agree."""
    same = sum((F.substring(a, 6 * i + 1, 6) == F.substring(b, 6 * i + 1, 6)).cast("int") for i in range(SAMPLES))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(same / F.lit(float(SAMPLES)))
