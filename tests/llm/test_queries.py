"""Test the built-in jobs on the sample tables against reference counts and held-out labels."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from itertools import cycle, islice, pairwise
from operator import itemgetter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from bintally.llm import queries
from bintally.llm.queries_sql import DUPLICATE_GROUPS_SQL
from bintally.llm.tokenizer import default_tokenizer_file
from tests.support import to_multiset, read_feed, records, get_sample_data_dir


@pytest.fixture(scope="module")
def data_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def docs(data_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_feed(data_dir, "documents")}


@pytest.fixture(scope="module")
def labels(data_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_feed(data_dir, "labels")}


@pytest.fixture(scope="module")
def token_ids(docs) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return {
        n: tokenizer.encode(d["text"], add_special_tokens=False).ids
        for n, d in docs.items()
    }


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_quality_predictions_match_unseen_labels(spark, data_dir, labels):
    rows = records(queries.document_quality(spark, data_dir))
    eval_rows = [
        row for row in rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert (
        np.mean([row["kept"] == labels[row["doc_id"]]["quality"] for row in eval_rows])
        >= 0.98
    )
    assert not any(row["kept"] for row in rows if row["base_failed"])


def test_toxicity_meets_held_out_f1_without_label_leakage(
    spark, tmp_path, data_dir, labels
):
    rows = records(queries.document_toxicity(spark, data_dir))
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    outcome_counts = Counter(
        row["predicted"] + labels[row["doc_id"]]["toxic"] for row in eval_rows
    )
    assert 2 * outcome_counts[2] / (2 * outcome_counts[2] + outcome_counts[1]) >= 0.8

    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(n)} for n, row in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert to_multiset(queries.document_toxicity(spark, str(tmp_path))) == to_multiset(
        rows
    )


def test_identifies_language_of_held_out_documents(spark, data_dir, docs):
    rows = records(queries.document_languages(spark, data_dir).where("held_out"))
    assert (
        np.mean([row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in rows])
        >= 0.99
    )


def test_extracts_article_text_with_and_without_semantic_markup(
    spark, tmp_path, data_dir
):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        (page["page_id"], extract_article(page["html"]))
        for page in read_feed(data_dir, "pages")
    ]
    assert to_multiset(
        queries.page_main_text(spark, data_dir).select("page_id", "text")
    ) == to_multiset(expected)

    def strip_semantic_markup(page_html: str) -> str:
        return re.sub("<(/?)(?:nav|article|footer|div)[^>]*>", r"<\1div>", page_html)

    pages = [
        page | {"html": strip_semantic_markup(page["html"])}
        for page in read_feed(data_dir, "pages")
    ]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    assert to_multiset(
        queries.page_main_text(spark, str(tmp_path)).select("page_id", "text")
    ) == to_multiset(expected)


def test_source_mix_upsamples_by_50_percent_and_meets_targets(spark, data_dir):
    mix_pdf = queries.source_mix(spark, data_dir).toArrow().to_pandas()
    source_totals = mix_pdf.groupby("source").agg({"target": "max", "taken": "sum"})
    assert source_totals.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert source_totals.taken.tolist() == pytest.approx(
        source_totals.target.tolist(), rel=0.01
    )


def test_paragraph_token_counts_sum_to_document_total(spark, data_dir, token_ids):
    totals_df = (
        queries.paragraph_tokens(spark, data_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert to_multiset(totals_df) == to_multiset(
        (n, len(ids)) for n, ids in token_ids.items()
    )


def test_url_and_embedding_jobs_preserve_row_count(spark, data_dir):
    jobs = {"pages": queries.url_verdicts, "embeddings": queries.duplicate_embeddings}
    for table_name, job in jobs.items():
        assert job(spark, data_dir).count() == len(read_feed(data_dir, table_name))


def test_duplicate_groups_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(DUPLICATE_GROUPS_SQL).fetchall()
    assert to_multiset(queries.duplicate_documents(spark, data_dir)) == to_multiset(
        expected
    )


def test_packing_covers_every_token_with_little_padding(spark, data_dir, token_ids):
    chunks = records(queries.packed_documents(spark, data_dir))
    tokens_per_doc = Counter()
    for chunk in chunks:
        ids = np.array([*token_ids[chunk["doc_id"]], 0], "<u4")
        assert chunk["ids_crc32"] == zlib.crc32(
            ids[chunk["start"] :][: chunk["length"]]
        )
        tokens_per_doc[chunk["doc_id"]] += chunk["length"]
    assert tokens_per_doc == {n: len(ids) + 1 for n, ids in token_ids.items()}
    assert tokens_per_doc.total() >= 0.99 * 1024 * len(
        {chunk["sequence_id"] for chunk in chunks}
    )


@pytest.mark.parametrize("lengths", [range(520, 700), [513] * 60])
def test_packing_splits_documents_to_avoid_padding(spark, tmp_path, lengths):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    texts = [
        "".join(islice(cycle([" a", " b", " c"]), length - 1)) for length in lengths
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    chunks = records(queries.packed_documents(spark, str(tmp_path)))
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for chunk in sorted(chunks, key=itemgetter("start")):
        ids = np.array([*tokenizer.encode(texts[chunk["doc_id"]]).ids, 0], "<u4")
        assert chunk["ids_crc32"] == zlib.crc32(
            ids[chunk["start"] :][: chunk["length"]]
        )
        assert chunk["start"] == tokens_per_doc[chunk["doc_id"]]
        tokens_per_doc[chunk["doc_id"]] += chunk["length"]
    for chunk in sorted(chunks, key=itemgetter("offset")):
        assert chunk["offset"] == tokens_per_sequence[chunk["sequence_id"]]
        tokens_per_sequence[chunk["sequence_id"]] += chunk["length"]
    assert (
        tokens_per_doc == dict(enumerate(lengths))
        and max(tokens_per_sequence.values()) <= 1024
    )
    assert 1024 * (len(tokens_per_sequence) - 1) <= 1.01 * sum(lengths)


def test_groups_near_duplicate_embeddings_and_audits_recall(spark, tmp_path, data_dir):
    assert queries.duplicate_embeddings(spark, data_dir).first().audited_recall is None
    vectors = np.random.default_rng(0).normal(size=(600, 32))
    vectors[500:] = vectors[:100] + 0.05 * vectors[100:200]
    labels = [0] * 550 + [1] * 50
    table = pa.table(
        {"vec_id": range(600), "embedding": vectors.tolist(), "label": labels}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    canonical_ids = {n: n % 500 for n in range(600) if n % 500 < 50}
    groups = [(n, int(n in canonical_ids), canonical_ids.get(n, n)) for n in range(600)]
    expected = [(*group, group[0] == group[2], 1.0, 100) for group in groups]
    assert to_multiset(
        queries.duplicate_embeddings(spark, str(tmp_path))
    ) == to_multiset(expected)


def test_best_fit_splits_only_long_documents_with_little_padding(
    spark, data_dir, token_ids
):
    chunks_df, expected = queries.best_fit_documents(spark, data_dir), []
    for doc_id, doc_token_ids in token_ids.items():
        ids = np.array([*doc_token_ids, 2], "<u4")
        spans = pairwise([0, *reversed(range(len(ids), 0, -1024))])
        expected += [
            (doc_id, n, a, b - a, zlib.crc32(ids[a:b]))
            for n, (a, b) in enumerate(spans)
        ]
    assert to_multiset(chunks_df.drop("sequence_id", "offset")) == to_multiset(expected)
    sequence_count = chunks_df.select("sequence_id").distinct().count()
    assert sum(chunk[3] for chunk in expected) >= 0.995 * 1024 * sequence_count
