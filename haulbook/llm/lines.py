"""Deduplicate runs of lines across a corpus, keeping the first occurrence. Everything here runs in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions.expressions import let
from haulbook.llm.corpus import KEY, Corpus, merge_spans, span

_WHITESPACE = " \t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame,
    window_size: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line covered by a duplicate window of `window_size` consecutive lines.

    A window's first occurrence is the one with the lowest id, then the lowest line number, so duplicates within a
    document also count. Windows are computed on the original input. Lines are split on `\\n`, trimmed, and compared
    by a 128-bit hash. Blank lines are skipped when forming windows and are only removed inside a removed window.

    Every row is returned with its deduplicated text, `n_lines`, `n_removed` and `removed_spans` (the merged ranges
    of line numbers). Existing columns with these names are overwritten. Null text stays null and, like empty text,
    has no lines. Rows with the same id and text are treated as one document and get the same result. Different
    texts with the same id are ordered by hash, and null ids sort last.
    """
    corpus = Corpus.of(docs, id_column, text_column)
    spans = F.col("spans")
    output_columns = {
        text_column: F.col("left"),
        "n_lines": F.size("lines").cast("long"),
        "n_removed": F.aggregate(
            spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
        ),
        "removed_spans": spans,
    }
    return corpus.restore(
        _with_deduplicated_text(corpus.rows, window_size), output_columns
    )


def drop_repeated_lines(
    docs: DataFrame,
    window_size: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate like `remove_repeated_lines`, but keep only the input columns and drop rows that become blank."""
    corpus = Corpus.of(docs, id_column, text_column)
    should_keep = (F.size("spans") == 0) | (
        F.btrim("left", F.lit(_WHITESPACE + "\n")) != ""
    )
    # Drop rows with explode: predicate pushdown would make a filter recompute all the columns it references.
    df = _with_deduplicated_text(corpus.rows, window_size).withColumn(
        "left", F.explode(F.when(should_keep, F.array("left")))
    )
    return corpus.restore(df, {text_column: F.col("left")})


def _with_deduplicated_text(df: DataFrame, window_size: int) -> DataFrame:
    """Add each text's `lines`, the `spans` to remove, and the deduplicated text as `left`."""
    if window_size < 1:
        raise ValueError("a window has at least one line")
    lines, spans = F.col("lines"), F.col("spans")
    deduplicated_text = F.when(F.size(spans) == 0, F.col("text")).otherwise(
        F.array_join(_lines_outside_spans(lines, spans), "\n")
    )
    return (
        df.join(_find_first_occurrences(df, window_size), KEY, "left")
        .withColumn("lines", _split_lines(F.col("text")))
        .withColumn(
            "spans",
            _duplicate_spans(lines, F.coalesce("firsts", F.array()), window_size),
        )
        .withColumn("left", deduplicated_text)
    )


def _find_first_occurrences(df: DataFrame, window_size: int) -> DataFrame:
    """Return `firsts` for each document: the indices of its windows that are first occurrences.

    Each distinct window is aggregated to a single location, so even a hot key repeated in a third of the corpus is
    reduced before the shuffle and never joined back to its occurrences. Windows absent from `firsts` are duplicates.
    """
    nonblank_lines = F.filter(
        F.transform(_split_lines(F.col("text")), _trim_line), lambda line: line != ""
    )

    def hash_windows(lines: Column) -> Column:
        def hash_window(index: Column) -> Column:
            window_lines = F.slice(lines, index + 1, window_size)
            return F.struct(
                F.xxhash64(window_lines).alias("high"),
                F.xxhash64(F.lit(1), window_lines).alias("low"),
            )

        return F.transform(_window_indices(lines, window_size), hash_window)

    return (
        df.select(
            *KEY,
            F.posexplode(let(nonblank_lines, hash_windows)).alias("number", "hash"),
        )
        .groupBy("hash.high", "hash.low")
        .agg(F.min(F.struct(*KEY, "number")).alias("first"))
        .groupBy("first.id", "first.variant")
        .agg(F.collect_list("first.number").alias("firsts"))
    )


def _duplicate_spans(
    lines: Column, first_occurrences: Column, window_size: int
) -> Column:
    """Return the merged line ranges covered by windows that are not in `first_occurrences`."""
    nonblank_indices = F.array_compact(
        F.transform(lines, lambda line, index: F.when(_trim_line(line) != "", index))
    )

    def build_spans(line_indices: Column) -> Column:
        duplicates = F.array_except(
            _window_indices(line_indices, window_size), first_occurrences
        )
        return F.transform(
            duplicates,
            lambda index: span(
                line_indices[index], line_indices[index + window_size - 1] + 1
            ),
        )

    return merge_spans(let(nonblank_indices, build_spans))


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    def slice_between_spans(lines: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(lines))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return let(lines, slice_between_spans)


def _window_indices(items: Column, window_size: int) -> Column:
    return F.when(
        F.size(items) >= window_size, F.sequence(F.lit(0), F.size(items) - window_size)
    ).otherwise(F.array())


def _split_lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITESPACE))
