"""The corpus pipeline end to end."""

from __future__ import annotations

import corpus_pipeline


def test_stages_run_on_their_own_results(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in packed.collect()}
    assert {1, 3, 8} <= ids and not {4, 5, 6, 9} & ids


def test_all_but_the_last_stage_keep_the_columns(spark, docs, nothing):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for frame in (docs, nothing):
            assert stage(spark, frame, "").columns == docs.columns
