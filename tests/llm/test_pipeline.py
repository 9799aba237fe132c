"""Test the five stages on a corpus with synthetic low-quality text, duplicates, leaks and PII."""

import pytest

import corpus_pipeline
from basketlab.llm.corpus import TABLE_SCHEMAS
from basketlab.plans.staging import materialize
from tests.llm.corpora import LONG_TEXT, perturb_text, generate_text

BENCHMARK_ITEM = generate_text(900, 30)
EMAIL_ADDRESS = "jo.doe@example.org"
TEXTS = {n: generate_text(n, 150) for n in range(60)} | {
    60: LONG_TEXT,
    61: f"{generate_text(61, 70)} {EMAIL_ADDRESS} {generate_text(161, 70)}",
    None: generate_text(62, 150),
    70: None,
    71: "",
    72: "### ".join(generate_text(72, 400).split()),
    73: "again and " * 50,
    80: generate_text(1, 150),
    81: perturb_text(generate_text(2, 150), 0, 1),
    90: f"{generate_text(90, 100)} {BENCHMARK_ITEM}",
}
DROPPED_IDS_BY_STAGE = {
    "quality_rules": {70, 71, 72, 73},
    "near_dedup": {80, 81},
    "decontamination": {90},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    sources = ["a", "b", None]
    rows = [(n, text, None, sources[(n or 0) % 3], None) for n, text in TEXTS.items()]
    tables = {
        "documents": rows + rows[:1],
        "labels": [(n, 1) for n in range(0, 61, 2)] + [(72, 0), (1, None)],
        "benchmark": [(1, BENCHMARK_ITEM), (None, None)],
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, table_rows in tables.items():
        spark.createDataFrame(table_rows, TABLE_SCHEMAS[name]).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    colliding_columns = [
        "'x' AS kept",
        "'x' AS leaks",
        "'x' AS pii",
        "'x' AS row",
        "'x' AS taken",
    ]
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").selectExpr(
        "*", *colliding_columns
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(TEXTS)
    *cleaning_stages, (_, mixing_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        docs_df = materialize(stage(spark, docs_df, folder))
        remaining_ids -= DROPPED_IDS_BY_STAGE.get(name, set())
        assert (
            docs_df.dtypes == expected_dtypes
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )

    rows = docs_df.collect()
    assert len(rows) == len(remaining_ids) and all(
        row[5:] == ("x",) * 5 for row in rows
    )
    assert [row.doc_id for row in rows if row.text != TEXTS[row.doc_id]] == [61]
    excerpts = mixing_stage(spark, docs_df, folder).collect()
    assert excerpts and not any(EMAIL_ADDRESS in row.text for row in excerpts)


def test_every_stage_handles_empty_table(spark, folder):
    docs_df = spark.createDataFrame([], TABLE_SCHEMAS["documents"])
    assert [
        stage(spark, docs_df, folder).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5


def test_pipeline_resumes_on_sample_corpus_and_fills_contiguous_slots(
    spark, small_folder, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:2])
        corpus_pipeline.run_pipeline(spark, small_folder, str(tmp_path))
    first_run_files = set(tmp_path.rglob("*.parquet"))
    mix_df = corpus_pipeline.run_pipeline(spark, small_folder, str(tmp_path))
    slots = {row.slot for row in mix_df.select("slot").collect()}
    assert len(slots) > 100 and slots == set(range(len(slots)))
    assert first_run_files and first_run_files < set(tmp_path.rglob("*.parquet"))
