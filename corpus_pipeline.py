"""Pipeline that turns raw documents into a shuffled training mixture.

Each stage takes `(spark, docs, sf_dir)` and returns the documents for the next stage. See the operators in
`haulbook.llm` for how nulls, ties and duplicate rows are handled. Extra columns pass through every stage, and empty
input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.corpus import read_table, run_steps
from haulbook.llm.decontamination import drop_contaminated
from haulbook.llm.language import fit_language_model, filter_by_language
from haulbook.llm.lines import drop_repeated_lines
from haulbook.llm.mixing import mix_sources
from haulbook.llm.near_duplicates import drop_near_duplicates
from haulbook.session import get_spark
from haulbook.sources.scratch import passes


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one or more of the languages in the `lang` column.

    If no document is labelled, the result is empty. Documents whose text is null or has no letters are dropped.
    A document's own label does not affect whether it is kept, and is left unchanged.
    """
    return filter_by_language(docs, fit_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence. Drop emptied documents and update `n_chars`."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Documents without words are never clustered."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Documents without words never match."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size. Null counts as a source."""
    return mix_sources(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory and read by the next stage. At most two
    of these intermediate tables exist at a time. The final stage is left for the caller to write, since reading it
    back would lose its row order.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with passes() as start_pass:
        for _, stage in filter_stages:
            start_pass()
            docs = run_steps(spark, partial(stage, spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into a shuffled training mixture."
    )
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument(
        "output",
        help="a new folder for the mixture, whose files are in the order to train in",
    )
    options = parser.parse_args()
    run(get_spark(), options.folder).write.parquet(options.output)


if __name__ == "__main__":
    main()
