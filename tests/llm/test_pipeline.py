"""End-to-end tests of the corpus pipeline, where each stage consumes the previous stage's output."""

import pytest

import corpus_pipeline
from carespark.llm import corpus
from carespark.session import write_through
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, make_labels_df
from tests.support import assert_rows, list_scratch_files


def test_each_filter_drops_rows_and_export_offsets_are_contiguous(spark, odd_dir):
    docs_df = corpus.load_documents(spark, odd_dir)
    *filter_stages, (_, export_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = write_through(stage(spark, docs_df, odd_dir))
        input_rows, output_rows = docs_df.collect(), filtered_df.collect()
        assert filtered_df.dtypes == docs_df.dtypes and set(output_rows) < set(
            input_rows
        )
        assert 0.6 * len(input_rows) < len(output_rows) == len(set(output_rows))
        docs_df = filtered_df
    exported_rows = export_stage(spark, docs_df, odd_dir).orderBy("doc_id").collect()
    assert [row.doc_id for row in exported_rows] == sorted(
        row.doc_id for row in output_rows
    )
    assert [row.start for row in exported_rows] == [0] + [
        row.start + row.n_tokens for row in exported_rows[:-1]
    ]


@pytest.mark.parametrize(
    ("rows", "kept"), [(EDGE_CASE_ROWS, [None, 9001, 9004, 9004, 9005]), ([], [])]
)
def test_handles_edge_case_and_empty_tables_and_removes_intermediate_files(
    spark, tmp_path, monkeypatch, rows, kept
):
    # Disable broadcasting so filter decisions are joined to the documents with a shuffle, as in a large corpus.
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", -1)
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "if(doc_id > 9002, 'en', NULL) AS lang"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    make_labels_df(spark, [], "quality").write.parquet(f"{tmp_path}/labels.parquet")
    spark.sql("SELECT 'q' AS item_id, 'no such passage' AS text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    files_before = list_scratch_files(spark)
    assert_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id"), list(zip(kept))
    )
    remaining_dirs = {
        path.relative_to(spark.conf.get("spark.checkpoint.dir")).parts[0]
        for path in list_scratch_files(spark) - files_before
    }
    assert sorted(name.partition("-")[0] for name in remaining_dirs) == [
        "stage",
        "tokens",
    ]
