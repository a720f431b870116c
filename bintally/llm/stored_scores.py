"""Per-document model scores, materialized once for calibration, reporting and filtering."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from bintally.llm import tables
from bintally.llm.text import clean_text
from bintally.workspace.scratch import materialize_to_parquet


@dataclass(frozen=True)
class StoredScores:
    """A corpus and its narrow score table on shared storage, with one row per document."""

    docs: DataFrame
    rows: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, **scores: Column) -> StoredScores:
        """Materialize ``doc_id``, a content hash and ``scores``. Requires ``text`` and ``lang``."""
        score_columns = (score.alias(name) for name, score in scores.items())
        return cls(
            docs,
            materialize_to_parquet(
                docs.select("doc_id", _content_key().alias("content"), *score_columns)
            ),
        )

    def without(
        self, rejected: DataFrame, fallback_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the documents that are not in ``rejected``, without shuffling their text.

        Rows with the same id, text and language are kept or dropped together. If ``rejected`` is
        too large to broadcast, ``fallback_filter`` filters the documents by rescoring them.
        """
        rejected_keys = materialize_to_parquet(rejected.select("doc_id", "content"))
        if rejected_keys.count() > tables.BROADCAST_ROWS:
            return fallback_filter(self.docs)
        join_condition = self.docs["doc_id"].eqNullSafe(rejected_keys["doc_id"]) & (
            _content_key() == rejected_keys["content"]
        )
        return self.docs.join(broadcast(rejected_keys), join_condition, "left_anti")


def _content_key() -> Column:
    """Hash the text and language to distinguish rows with duplicate or null ids."""
    return xxhash64(clean_text(), col("lang").cast("string"))
