import shutil

import pytest

import corpus_pipeline
from safetylake.llm.token_output import read_manifest
from safetylake.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, stored_rows
from tests.support import rows


def test_each_stage_transforms_previous_stage_output(spark, medium_data, folder):
    docs = read_table(spark, medium_data, "documents")
    stage_rows = [rows(docs, "doc_id", "text")]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = (folder / name).write_table(stage(spark, docs, medium_data))
        assert result.dtypes == docs.dtypes
        docs = result
        stage_rows.append(rows(docs, "doc_id", "text"))
        assert set(stage_rows[-1]) < set(stage_rows[-2])
    _, filtered, deduplicated, decontaminated, mixed = stage_rows

    labels = stored_rows(medium_data, "labels", "doc_id", "quality")
    accepted = dict(filtered)
    assert sum(
        (doc_id in accepted) == quality for doc_id, quality in labels
    ) >= 0.98 * len(labels)
    assert (
        len({text for _, text in deduplicated})
        == len(deduplicated)
        > 0.8 * len(filtered)
    )
    items = [text for (text,) in stored_rows(medium_data, "benchmark", "text")]
    assert decontaminated == [
        (doc_id, text)
        for doc_id, text in deduplicated
        if not any(item in text for item in items)
    ]
    assert len(mixed) > len(set(mixed))
    output_df = corpus_pipeline.STAGES[-1][1](spark, docs, medium_data)
    assert [doc_id for _, doc_id in rows(output_df, "start", "doc_id")] == [
        doc_id for doc_id, _ in mixed
    ]


@pytest.mark.parametrize(
    ("documents", "doc_ids"), [(EDGE_CASE_ROWS, [None, 1, 3, 4, 5, 6, 6]), ([], [])]
)
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, table, small_data, folder, documents, doc_ids
):
    (folder / "documents.parquet").write_table(make_corpus(spark, documents))
    (folder / "labels.parquet").write_table(
        table("doc_id long, quality int", [(None, 0), (4, None)])
    )
    shutil.copy(f"{small_data}/benchmark.parquet", folder.path)
    output_df = corpus_pipeline.run(spark, folder.path, (folder / "tokens").path)
    assert [doc_id for (doc_id,) in rows(output_df, "doc_id")] == doc_ids
    assert sum(
        count for (count,) in rows(read_manifest(folder / "tokens"), "n_documents")
    ) == len(doc_ids)
