"""Mix data sources to target weights by Poisson resampling. Everything here runs in the JVM."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.corpus import KEY, Corpus
from haulbook.operators.joins import Lookup, estimate_size_bytes
from haulbook.sources.scratch import materialize_and_measure

_FRACTION_BITS = 53


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Upsample or downsample each source to its target share of the text, then globally shuffle the result.

    A source's target is its entry in `weights` (0 if missing), or its size to the power `smoothing` if `weights` is
    not given. Targets are normalised to sum to 1 over the sources that have text, and the expected output size is
    `epochs` times the input size, in UTF-8 bytes. This determines each source's `repeat_rate`. A document's
    `n_copies` is drawn from a Poisson distribution with that mean, using a hash of `seed`, its id and its text.

    Each copy has the input columns plus `repeat_rate`, `n_copies`, a 1-based `copy_no`, and the `shuffle_key` that
    the output is sorted by. Existing columns with these names are overwritten. Results are deterministic regardless
    of partitioning or retries. A null source is treated as a regular source. Null or empty text has size 0 and is
    sampled at its source's rate; a source with no text has rate 0. Rows with the same id and text are not
    deduplicated and get the same random draws.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in (epochs, smoothing, *(weights or {}).values())
    ):
        raise ValueError(
            "weights, smoothing and epochs must be finite and not negative"
        )
    corpus = Corpus.of(docs, id_column, text_column)
    source = corpus.column(source_column).cast("string")
    # Encode the source as JSON to get a null-safe join key.
    df = corpus.rows.withColumns(
        {"source": source, "source_key": F.to_json(F.array(source))}
    )
    rates = _compute_sampling_rates(df, weights, smoothing, epochs)
    uniform_draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *KEY), 64 - _FRACTION_BITS
    ) / float(2**_FRACTION_BITS)
    resampled = (
        rates.join_to(df, "inner")
        .withColumn("draw", uniform_draw)
        .withColumn("n_copies", poisson_quantile(F.col("draw"), F.col("repeat_rate")))
        .withColumn(
            "copy_no",
            F.explode(F.when(F.col("n_copies") > 0, F.sequence(F.lit(1), "n_copies"))),
        )
        .withColumn("shuffle_key", F.xxhash64(F.lit(seed), *KEY, "copy_no"))
    )
    output_columns = {
        name: F.col(name)
        for name in ("repeat_rate", "n_copies", "copy_no", "shuffle_key")
    }
    return corpus.restore(resampled, output_columns).orderBy("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `probability`, which must be in [0, 1).

    Terms are computed in log space because the first ones underflow once the mean exceeds about 700.
    """

    def build_state(count: Column, log_term: Column, remaining: Column) -> Column:
        return F.struct(
            count.alias("count"),
            log_term.alias("log_term"),
            (remaining - F.exp(log_term)).alias("left"),
        )

    def add_term(acc: Column, count: Column) -> Column:
        next_state = build_state(
            count, acc["log_term"] + F.log(mean / count), acc["left"]
        )
        return F.when(acc["left"] >= 0, next_state).otherwise(acc)

    # Beyond this count, the CDF is indistinguishable from 1 in double precision.
    max_count = F.ceil(mean + 9 * F.sqrt(mean) + 14).cast("int")
    return F.aggregate(
        F.sequence(F.lit(1), max_count),
        build_state(F.lit(0), -mean, probability),
        add_term,
    )["count"]


def _compute_sampling_rates(
    df: DataFrame,
    weights: Mapping[str | None, float] | None,
    smoothing: float,
    epochs: float,
) -> Lookup:
    size = F.col("size")
    target_weight = (
        F.pow(size, smoothing)
        if weights is None
        else _configured_weight(F.col("source"), weights)
    )
    source_stats = (
        df.groupBy("source_key", "source")
        .agg(
            F.count("*").alias("count"),
            F.zeroifnull(F.sum(F.octet_length("text"))).alias("size"),
        )
        .withColumn("target", F.when(size > 0, target_weight).otherwise(0.0))
    )
    source_stats, totals = materialize_and_measure(
        source_stats,
        size=F.sum(size),
        target=F.sum("target"),
        memory=estimate_size_bytes(source_stats),
    )
    if totals["size"] and not totals["target"]:
        raise ValueError("no source that has text has a positive weight")
    bytes_per_weight = (
        epochs * totals["size"] / totals["target"] if totals["size"] else 0.0
    )
    rate = F.when(size > 0, F.col("target") * bytes_per_weight / size).otherwise(0.0)
    # Round to float: the last digits of the target sum depend on summation order and must not affect sampling.
    rates = source_stats.select(
        "source_key", rate.cast("float").cast("double").alias("repeat_rate")
    )
    return Lookup(
        rates,
        "source_key",
        totals["memory"],
        key_counts=source_stats.select("source_key", "count"),
    )


def _configured_weight(source: Column, weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.map_from_arrays(
        F.lit([*named_weights]).cast("array<string>"),
        F.lit([*named_weights.values()]).cast("array<double>"),
    )
    return F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
        F.coalesce(weight_map[source], F.lit(0.0))
    )
