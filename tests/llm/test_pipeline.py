"""Tests for the corpus pipeline stages, including edge-case rows and empty input."""

import pytest

import corpus_pipeline
from tenderlake.llm.queries import read_corpus_table
from tenderlake.sinks.scratch import materialize
from tests.compare import run_sql, to_tuples
from tests.llm.corpus import make_documents_df

CLEAN_TEXTS_SQL = """
    SELECT DISTINCT ON (text[:30]) text FROM documents JOIN labels USING (doc_id)
    WHERE quality = 1 AND toxic = 0 AND lang = 'en' AND n_chars BETWEEN 1500 AND 3000 AND text !~ '(?s).*[0-9].*'
    ORDER BY text LIMIT 4
"""


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def odd_rows(folder):
    first, second, third, fourth = run_sql(CLEAN_TEXTS_SQL, folder)["text"].to_pylist()
    # The password and the low-quality text are synthetic.
    rows = [
        (1, first),
        (1, first),
        (2, first + " more"),
        (3, f"{second} password=hunter22"),
        (None, third),
    ]
    return [*rows, (4, fourth.replace(" ", "### ")), (5, None), (6, "")]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_by_rules, [1, 1, 2, 3, None]),
        (corpus_pipeline.filter_by_grade, [1, 1, 2, 3, None]),
        (corpus_pipeline.deduplicate, [1, 3, 4, 5, 6, None]),
    ],
)
def test_filter_stage_returns_expected_rows_unchanged(
    spark, folder, odd_rows, stage, kept
):
    docs = make_documents_df(spark, odd_rows)
    result = stage(spark, docs, folder)
    rows = to_tuples(result)
    assert result.dtypes == docs.dtypes and set(rows) <= set(to_tuples(docs))
    assert sorted((row[0] for row in rows), key=str) == kept


def test_redaction_changes_only_texts_with_secrets(spark, folder, odd_rows):
    redacted_rows = [
        (doc_id, text and text.replace("hunter22", "[REDACTED]"))
        for doc_id, text in odd_rows
    ]
    result = corpus_pipeline.redact(spark, make_documents_df(spark, odd_rows), folder)
    expected = make_documents_df(spark, redacted_rows)
    assert result.dtypes == expected.dtypes and to_tuples(result) == to_tuples(expected)


def test_all_stages_handle_empty_input(spark, data_dir):
    docs = make_documents_df(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(data_dir / "sf0.001")))
        assert docs.isEmpty()


def test_full_pipeline_keeps_good_documents_and_drops_duplicate_low_quality_and_toxic_ones(
    spark, folder
):
    packed = (
        corpus_pipeline.run(spark, folder).where("piece = 0").select("doc_id", "piece")
    )
    labelled = read_corpus_table(spark, folder, "documents").join(
        read_corpus_table(spark, folder, "labels"), "doc_id", "left"
    )
    docs = labelled.join(packed, "doc_id", "left").toPandas()
    is_packed = docs.piece.notna()
    assert docs.text[is_packed].is_unique and not is_packed[docs.quality == 0].any()
    assert (
        is_packed[(docs.quality == 1) & (docs.toxic == 0)].mean() > 0.8
        and not is_packed[docs.toxic == 1].any()
    )
