from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from bintally.workspace.scratch import materialize_to_parquet
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    VOCABULARY,
    documents,
    generate_text,
)
from tests.support import create_arrow_table, to_multiset, records

LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    languages = [*VOCABULARY] * 200
    rows = [
        (n, generate_text(rng, 80, lang, 3 * (n % 5 == 0)), lang, f"source {n % 4}")
        for n, lang in enumerate(languages)
    ]
    duplicates = [
        (1000 + n, text + " tototo" * (n % 2), *rest) for n, text, *rest in rows[1:5]
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(500)]
    pq.write_table(
        create_arrow_table(LABELS_SCHEMA, labels), tmp_path / "labels.parquet"
    )

    docs = documents(spark, rows + duplicates + EDGE_CASE_DOCUMENTS)
    input_rows, stage_ids = set(to_multiset(docs)), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, str(tmp_path)))
        assert set(to_multiset(docs)) <= input_rows
        stage_ids[name] = Counter(row["doc_id"] for row in records(docs))

    clean_ids = {n for n in range(600) if n % 5}
    edge_case_ids = {row[0] for row in EDGE_CASE_DOCUMENTS}
    assert set(stage_ids["toxicity"]) == clean_ids | edge_case_ids | {
        row[0] for row in duplicates
    }
    assert (
        {9001, 9002, 9003, 9004}
        <= set(stage_ids["toxicity"] - stage_ids["language"])
        <= edge_case_ids
    )
    assert (
        set(stage_ids["near_duplicates"]) - edge_case_ids == clean_ids
        and stage_ids["near_duplicates"][9007] == 1
    )
    assert (
        set(stage_ids["mixing"]) <= set(stage_ids["near_duplicates"])
        and max(stage_ids["mixing"].values()) == 2
    )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert (
        Counter(row["doc_id"] for row in records(packed_df.filter("start = 0")))
        == stage_ids["mixing"]
    )


def test_interrupted_run_resumes_from_first_incomplete_stage(
    tmp_path, monkeypatch, capsys
):
    def make_drop_stage(doc_id: int):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            if started_stages == [0, 1]:
                raise OSError("power cut")
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    started_stages = []
    argv = ["--data", str(tmp_path), "--folder", str(tmp_path / "run")]
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, zip(range(4))),
        tmp_path / "documents.parquet",
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*map(make_drop_stage, range(3))])
    with pytest.raises(OSError, match="power cut"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert started_stages == [0, 1, 1, 2]
    assert (
        capsys.readouterr().out.split() == "without_0 3 without_1 2 without_2 1".split()
    )


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    pq.write_table(create_arrow_table(LABELS_SCHEMA, []), tmp_path / "labels.parquet")
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
