"""End-to-end tests for the corpus pipeline, using synthetic documents that exercise each stage."""

from __future__ import annotations

from random import Random

import corpus_pipeline
from haulbook.sources.scratch import materialize
from tests.llm.texts import (
    BENCHMARK_COLUMNS,
    assert_clashing_columns_survive,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, values


def write_tables(spark, folder, docs, benchmark_rows):
    docs.write.parquet(str(folder / "documents.parquet"))
    make_df(spark, BENCHMARK_COLUMNS, benchmark_rows).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = Random(1)
    footer = "\n".join(generate_text(rng, "north", 8) for _ in range(3))
    leaked_text = generate_text(rng, "north", 20)
    texts = {doc_id: generate_text(rng, "north", 100) for doc_id in range(20)}
    texts |= {
        20: None,
        21: "",
        22: "123 456",
        23: f"{generate_text(rng, 'north', 30)}\n{footer}",
        24: footer,
    }
    texts |= {25: f"{generate_text(rng, 'north', 30)}\n{footer}", 26: f"{texts[0]} ka"}
    texts[27] = f"{generate_text(rng, 'north', 30_000)} {leaked_text}"
    rows = [
        (doc_id, text, "north", "big" if doc_id % 5 else None)
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[1],
        (None, generate_text(rng, "south", 100), "south"),
        (28, generate_text(rng, "south", 50)),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    folder = write_tables(spark, tmp_path, docs, [(1, leaked_text)])
    expected_dtypes = docs.dtypes
    dropped_ids = []
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        input_docs = docs
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == expected_dtypes
        dropped_ids.append(
            values(
                input_docs.select("doc_id").exceptAll(docs.select("doc_id")), "doc_id"
            )
        )
    assert dropped_ids == [[20, 21, 22], [24], [1, 26], [27]]
    unique_line = texts[25].split("\n")[0]
    assert_same_rows(
        docs.filter("doc_id = 25").select("text", "n_chars"),
        [(unique_line, len(unique_line))],
    )
    mixed_df = corpus_pipeline.run(spark, folder)
    assert_same_rows(mixed_df, mix_stage(spark, docs, folder))
    assert_clashing_columns_survive(mixed_df)


def test_handles_empty_inputs(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, make_documents_df(spark, []), [])
    ).isEmpty()
