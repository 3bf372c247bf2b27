import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.building import write_parquet
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    document,
    make_edge_case_documents,
    generate_text,
)

# The benchmark question and the low-quality documents are synthetic test data.
BENCHMARK_QUESTION = generate_text(900, 25)
CLEAN_DOCS = [
    document(
        doc_id, generate_text(doc_id, 1_500), source="web" if doc_id % 5 else "books"
    )
    for doc_id in range(40)
]
LOW_QUALITY_DOCS = [
    document(100, None),
    document(101, "buy now " * 50),
    document(102, " | ".join(generate_text(102).split())),
]
DUPLICATE_DOCS = [
    document(200, CLEAN_DOCS[0][1]),
    document(201, f"{CLEAN_DOCS[1][1]} the end"),
]
CONTAMINATED_DOCS = [
    document(300, f"{generate_text(300)} {BENCHMARK_QUESTION}, {generate_text(301)}")
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_parquet(
        corpus_dir / "documents.parquet",
        DOCUMENTS_SCHEMA,
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
    )
    write_parquet(
        corpus_dir / "benchmark.parquet",
        "item_id bigint, text string",
        [(1, BENCHMARK_QUESTION), (None, None)],
    )
    return str(corpus_dir)


def test_stages_remove_expected_rows_and_match_end_to_end_run(spark, documents, folder):
    *filters, mix, shard = (stage for _, stage in corpus_pipeline.STAGES)
    rows = CLEAN_DOCS + CONTAMINATED_DOCS + DUPLICATE_DOCS + LOW_QUALITY_DOCS
    for stage, rows_to_drop in zip(
        filters, (LOW_QUALITY_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS), strict=True
    ):
        assert_rows(
            stage(spark, documents(rows), folder), rows := rows[: -len(rows_to_drop)]
        )
    mixed = collect_rows(mix(spark, documents(rows), folder))
    assert set(mixed) <= set(CLEAN_DOCS) and len(set(mixed)) < len(mixed)
    sharded = collect_rows(shard(spark, documents(mixed), folder))
    assert sorted(row[:-2] for row in sharded) == sorted(mixed)
    assert_rows(corpus_pipeline.run(spark, folder), sharded)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_conflicting_columns(
    spark, documents, folder, name, stage
):
    extra_columns = [
        column
        for column in CONFLICTING_COLUMN_NAMES
        if name != "sharding" or column not in ("slot", "shard")
    ]
    docs = documents(make_edge_case_documents()).withColumns(
        dict.fromkeys(extra_columns, lit("mine"))
    )
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns + ["slot", "shard"] * (name == "sharding")
    output_rows = {row[: len(docs.columns)] for row in collect_rows(result)}
    assert output_rows and output_rows <= set(collect_rows(docs))
    assert not stage(spark, documents([]), folder).collect()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_output_is_unchanged_by_task_retries(
    spark, documents, folder, name, stage
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test")

    docs = documents(CLEAN_DOCS + CONTAMINATED_DOCS + DUPLICATE_DOCS + LOW_QUALITY_DOCS)
    assert_rows(
        stage(spark, docs.mapInArrow(fail_first_attempt, docs.schema), folder),
        collect_rows(stage(spark, docs, folder)),
    )


def test_cli_applies_weights_and_does_not_overwrite_output(spark, folder, tmp_path):
    arguments = [
        folder,
        str(tmp_path / "shards"),
        "--weight",
        "books",
        "3",
        "--weight",
        "web",
        "1",
        "--epochs",
        "20",
    ]
    corpus_pipeline.main([*arguments, "--shards", "3"])
    written = spark.read.parquet(arguments[1])
    assert dict(collect_rows(written.groupBy("source").count())) == pytest.approx(
        {"books": 600, "web": 200}, rel=0.2
    )
    assert_rows(written.select("shard").distinct(), [(0,), (1,), (2,)])
    with pytest.raises(SystemExit):
        corpus_pipeline.main(arguments)


def test_rejects_options_for_unknown_stage(spark, folder):
    with pytest.raises(ValueError, match="mixing"):
        corpus_pipeline.run(spark, folder, mixing={"epochs": 2})
