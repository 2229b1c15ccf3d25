"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from glyphmill.session import create_local_df, materialize
from tests.llm.brute_force import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows_equal

CLEAN_TEXTS = {
    doc_id: generate_text(doc_id, 200, vocabulary=300) for doc_id in range(60)
}
LOW_QUALITY_TEXTS = {
    doc_id: generate_text(doc_id, 200, vocabulary=300).upper().replace(" ", "!! ")
    for doc_id in range(100, 140)
}
BENCHMARK_ITEM = generate_text(999, 15, vocabulary=300)

# An exact duplicate, a near-duplicate, benchmark contamination, and a fake credential.
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[0],
    201: replace_random_words(CLEAN_TEXTS[1], 0, 1),
    202: f"{generate_text(202, 200, vocabulary=300)} {BENCHMARK_ITEM}",
    203: f"{generate_text(203, 200, vocabulary=300)} pwd='m4de-Up!9x'",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    docs_df = make_documents(
        spark, CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS
    ).withColumns({"score": F.lit("own"), "n_chars": F.length("text")})
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS))
        for doc_id in CLEAN_TEXTS | LOW_QUALITY_TEXTS
        if doc_id % 4
    ]
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return corpus_dir


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, tables, tokenizer
):
    expected_texts = CLEAN_TEXTS | {
        203: INJECTED_TEXTS[203].replace("m4de-Up!9x", "[REDACTED]")
    }
    token_ids_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in expected_texts.items()
    }
    expected = [
        (
            doc_id,
            expected_texts[doc_id],
            "own",
            len(expected_texts[doc_id]),
            ids,
            len(ids),
        )
        for doc_id, ids in token_ids_by_doc.items()
    ]
    assert_rows_equal(corpus_pipeline.run(spark, tables), expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_columns_and_handles_edge_cases_and_empty_input(
    spark, tables, name, stage
):
    rows = [
        *CLEAN_TEXTS.items(),
        (2, CLEAN_TEXTS[2]),
        *enumerate(EDGE_CASE_TEXTS, 300),
        (None, None),
        (None, CLEAN_TEXTS[3]),
    ]
    conflicting_cols = dict.fromkeys(
        ["doc", "score", "predicted", "kept", "contaminated", "spans", "lang"],
        F.lit(None),
    )
    docs_df = make_documents(spark, rows).withColumns(
        {
            col_name: null_col.cast("string")
            for col_name, null_col in conflicting_cols.items()
        }
    )
    docs_df = materialize(docs_df.select(*reversed(docs_df.columns)), "odd")
    result_df = stage(spark, docs_df, tables)
    assert result_df.dtypes == docs_df.dtypes + [
        ("ids", "array<int>"),
        ("n_tokens", "bigint"),
    ] * (name == "bpe")
    assert set(CLEAN_TEXTS.items()) <= {
        (row.doc_id, row.text) for row in result_df.collect()
    }
    assert stage(spark, docs_df.limit(0), tables).collect() == []
