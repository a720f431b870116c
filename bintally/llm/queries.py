"""Jobs that run each operator with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    crc32,
    expr,
    least,
    lit,
    regexp_extract,
    struct,
)

from bintally.llm.best_fit import BestFitConfig, pack_best_fit
from bintally.llm.embedding_dedup import NNDescentConfig, find_embedding_duplicates
from bintally.llm.html_text import extract_main_text
from bintally.llm.language import fit_language_model
from bintally.llm.minhash import MinHashConfig, near_duplicates
from bintally.llm.mixing import MixPlan, mix_sources
from bintally.llm.packing import pack_pieces
from bintally.llm.pieces import chunk_documents, slice_token_ids
from bintally.llm.quality import score_quality
from bintally.llm.tables import broadcast_if_small, aggregate_by_key
from bintally.llm.text import clean_text
from bintally.llm.token_counts import attribute_tokens, paragraph_sections
from bintally.llm.toxicity import fit_toxicity_model
from bintally.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, url_path
from bintally.workspace.scratch import materialize_to_parquet

# Above this padding fraction, packing splits documents that would fit in one sequence.
MAX_PADDING = 0.01

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% test split, which is excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Build a mix of 1.5 times the corpus word count, cycling source weights through 3, 1, 2."""

    def assign_weights(sources: list[str | None]) -> dict[str | None, int]:
        return dict(zip(sources, cycle((3, 1, 2))))

    return mix_sources(
        docs, assign_weights, budget=1.5, max_epochs=2, block_words="auto"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as ``kept`` if they are likely good and neither too short nor repetitive."""
    scored, _ = score_quality(read_table(spark, data_dir, "documents"))
    base_failed = expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return scored.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & col("is_good")).alias("kept"),
        "quality",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the global and per-language thresholds."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return model.judge().select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= model.default_threshold).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    mix = build_standard_mix(read_table(spark, data_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely language of each document."""
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_language_model(docs, held_out=is_held_out()).identify()
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def paragraph_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each paragraph of each document."""
    return attribute_tokens(
        read_table(spark, data_dir, "documents"), paragraph_sections(clean_text())
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label that a cosine of 0.98 links, with the audited recall."""
    result = find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), NNDescentConfig(threshold=0.98)
    )
    recall = lit(result.recall).cast("double")
    link_count = lit(result.audited_links).cast("long")
    return result.vectors.withColumns(
        {"audited_recall": recall, "audited_links": link_count}
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to the labels seen for its URL template.

    Pages are unlabelled. A page whose last path segment is the id of a labelled document inherits
    that label, and is bad if the document is toxic or low quality.
    """
    url_doc_id = regexp_extract(
        url_path(clean_text("url")), r"/([0-9]+)(?:\.\w+)?/?$", 1
    )
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", url_doc_id.try_cast("long").alias("doc_id")
    )
    is_bad = bool_or((col("toxic") == 1) | (col("quality") == 0))
    labels = aggregate_by_key(
        read_table(spark, data_dir, "labels"), ["doc_id"], is_bad=is_bad
    )
    return filter_urls(pages.join(labels, "doc_id", "left"), col("is_bad"), URL_RULES)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashConfig(threshold=0.85)
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in 1,024-token sequences, with a checksum of its token ids.

    Checksums are shuffled instead of token ids. If packing splits a piece, its document is
    re-tokenized to compute the new checksums.
    """
    docs = read_table(spark, data_dir, "documents")
    checksum = crc32("ids").alias("ids_crc32")
    pieces = chunk_documents(docs).select(
        "doc_id", "start", "length", checksum, "doc_tokens"
    )
    packed = materialize_to_parquet(
        pack_pieces(materialize_to_parquet(pieces), max_padding=MAX_PADDING)
    )
    offset = col("start") % 1024
    is_split = col("length") < least(
        col("doc_tokens") - col("start") + offset, lit(1024)
    )
    fragments = packed.filter(is_split)
    if fragments.isEmpty():
        return packed

    piece_key = struct("doc_id", (col("start") - offset).alias("start"), "ids_crc32")
    split_doc_ids = broadcast_if_small(
        fragments.select(col("doc_id").alias("cut_id")).distinct()
    )
    rechunked = chunk_documents(
        docs.join(
            split_doc_ids, docs.doc_id.eqNullSafe(split_doc_ids.cut_id), "left_semi"
        )
    )
    source_pieces = rechunked.withColumn("ids_crc32", checksum).select(
        piece_key.alias("origin"), "ids"
    )
    fragment_checksum = crc32(slice_token_ids(col("ids"), offset, col("length")))
    with_ids = fragments.join(source_pieces.distinct(), piece_key == col("origin"))
    with_checksums = with_ids.withColumn("ids_crc32", fragment_checksum).select(
        packed.columns
    )
    return packed.filter(~is_split).union(with_checksums)


def best_fit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack like ``packed_documents``, but never split a document that fits in one sequence.

    Each document ends with token id 2.
    """
    docs = read_table(spark, data_dir, "documents")
    config = BestFitConfig(capacity=1024)
    pieces = chunk_documents(
        docs, config.capacity, end_id=2, short_piece_first=True
    ).select(
        "doc_id",
        ceil(col("start") / config.capacity).cast("int").alias("piece"),
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
    )
    return pack_best_fit(pieces, config, short_pieces=docs.count())
