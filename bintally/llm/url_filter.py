"""URL filtering with a per-host tree of path templates, using only DataFrame functions.

Quality varies within a site: ``/wiki/...`` may be worth keeping while ``/tag/...`` is not. The tree
learns which path patterns are bad from labelled pages, so it can classify unlabelled pages too.

1. Numbers and long hexadecimal ids in a segment are replaced with wildcards, and pages are grouped
   by the resulting pattern (the ``shape`` column).
2. Level by level, a node's branches and their subtrees are merged into ``*``, unless a branch's
   bad-label rate differs significantly from its siblings'. Branches that differ in the same
   direction are merged by the same rule into ``{worse}`` or ``{cleaner}``.
3. A template is rejected if its bad-label rate is high after smoothing towards the rate for the
   rest of its host, which in turn is smoothed towards the global rate.

Every step is a partial aggregation or a splittable join, so the data may be skewed to one host.
Paths are never truncated: building the tree takes one pass per fork on a path, not per segment.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    translate,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from bintally.llm.tables import aggregate_by_key, with_group_totals
from bintally.llm.text import clean_text
from bintally.workspace.scratch import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = (
    r"(?i)(?<![0-9a-z])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-)?[0-9a-f]{12,}+(?![0-9a-z])"
)


class UrlRule(NamedTuple):
    """A manual allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parameters for building and classifying path templates.

    Attributes:
        distinct_at: The chi-squared critical value at which a branch differs from its siblings.
            The default corresponds to p = 0.001.
        least_labels: The minimum number of labels a branch needs to be split from its siblings.
        smoothing: The strength of the prior, as a pseudo-count of labels.
        reject_at: The smoothed bad-label rate at or above which a template is rejected.
    """

    distinct_at: float = 10.83
    least_labels: int = 5
    smoothing: float = 8.0
    reject_at: float = 0.7


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to a ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``."""
    return regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def path_pattern(path: Column) -> Column:
    """Split a path into non-empty segments, replacing hex ids and numbers with wildcards."""
    normalised_path = regexp_replace(
        regexp_replace(path, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return regexp_extract_all(normalised_path, lit("[^/]+"), 0)


def learn_templates(
    parsed_pages: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return the ``template`` and its smoothed ``bad_share`` for each ``host`` and ``shape``.

    ``parsed_pages`` has one row per page, with a null ``is_bad`` for unlabelled pages.
    """
    label_counts = parsed_pages.groupBy("host", "shape").agg(
        count("is_bad").alias("labels"), count_if("is_bad").alias("bad")
    )
    root_columns = {"node": _path_digest("host"), "template": lit(""), "depth": lit(0)}
    root_shapes = materialize_to_parquet(
        label_counts.withColumns(
            {"shape_id": _path_digest("host", "shape"), **root_columns}
        )
    )
    total_labels, total_bad = root_shapes.agg(F.sum("labels"), F.sum("bad")).first()
    shapes = _grow_template_tree(root_shapes, tree)

    def smooth_rate(
        bad_count: Column, label_count: Column, prior: Column | float
    ) -> Column:
        return (bad_count + tree.smoothing * prior) / (label_count + tree.smoothing)

    templates = _with_sibling_counts(shapes, ["host"], "template")
    global_prior = ((total_bad or 0) + 1) / ((total_labels or 0) + 2)
    host_prior = smooth_rate(col("other_bad"), col("other_labels"), global_prior)
    bad_share = smooth_rate(col("bad"), col("labels"), host_prior).alias("bad_share")
    return shapes.join(
        templates.select("host", "template", bad_share), ["host", "template"]
    ).select(
        "host",
        "shape",
        when(col("template") == "", "/").otherwise(col("template")).alias("template"),
        "bad_share",
    )


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Classify pages (``page_id``, ``url``) as allow or block; ``is_bad`` is the nullable label.

    Returns one row per input row: ``page_id``, ``host``, ``path``, the longest matching ``rule``
    (ties go to the first listed), the ``verdict``, and the ``template`` with its ``bad_share``. A
    matching rule takes precedence over the template's verdict.

    A URL that is null or lacks ``://`` has an empty host and path. Every row is counted and
    returned, even if its id is null or duplicated. Without labels, only rules block pages. Empty
    input gives an empty result. Extra columns are ignored, regardless of name, unless ``is_bad``
    references them.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    url = clean_text("url")
    host = col("host")
    path = col("path")
    parsed_pages = materialize_to_parquet(
        pages.select(
            "page_id",
            url_host(url).alias("host"),
            url_path(url).alias("path"),
            is_bad.cast("boolean").alias("is_bad"),
        ).withColumn("shape", path_pattern(path))
    )
    rule_matches = [
        when(
            rule.fits(host, path), array(lit(rule.host + rule.path), lit(rule.verdict))
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    template_verdict = when(col("bad_share") >= tree.reject_at, BLOCK).otherwise(ALLOW)
    decision = coalesce(*rule_matches, array(lit(None), template_verdict))
    return parsed_pages.join(
        materialize_to_parquet(learn_templates(parsed_pages, tree)), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        decision[0].alias("rule"),
        decision[1].alias("verdict"),
        "template",
        "bad_share",
    )


def _with_sibling_counts(
    shapes: DataFrame, parent_keys: list[str], child_key: str
) -> DataFrame:
    """Sum label counts per child, adding sibling totals as ``other_labels`` and ``other_bad``."""
    children = shapes.groupBy(*parent_keys, child_key).agg(
        F.sum("labels").alias("labels"), F.sum("bad").alias("bad")
    )
    with_totals = with_group_totals(
        materialize_to_parquet(children),
        parent_keys,
        other_labels=F.sum("labels"),
        other_bad=F.sum("bad"),
        siblings=count("*") - 1,
    )
    return with_totals.withColumns(
        {
            f"other_{name}": col(f"other_{name}") - col(name)
            for name in ("labels", "bad")
        }
    )


def _differs_from_siblings(tree: TemplateTreeConfig) -> Column:
    """Check whether a branch's bad-label rate differs from its siblings' (Pearson chi-squared)."""
    labels, bad, other_labels, other_bad = (
        col(name).cast("double")
        for name in ("labels", "bad", "other_labels", "other_bad")
    )
    total_labels = labels + other_labels
    total_bad = bad + other_bad
    chi_squared = try_divide(
        total_labels * (bad * other_labels - other_bad * labels) ** 2,
        labels * other_labels * total_bad * (total_labels - total_bad),
    )
    return (labels >= tree.least_labels) & (chi_squared >= tree.distinct_at)


def _path_digest(*parts: str) -> Column:
    """Hash a host and path into a compact key, to avoid repeating a long path for each segment."""
    return unhex(md5(concat_ws("/", *parts)))


def _grow_template_tree(shapes: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Extend each template to the full length of its shape. Completed shapes skip later passes."""
    completed = []
    is_complete = col("depth") == size("shape")
    while not completed or not shapes.isEmpty():
        extended = materialize_to_parquet(_descend(shapes, tree))
        completed.append(extended.filter(is_complete))
        shapes = extended.filter(~is_complete)
    return reduce(DataFrame.unionByName, completed)


def _descend(shapes: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Extend each node's templates to its next fork, or to full length if it has none.

    A node is not split until a branch differs, so all of its levels can be tested in one pass.
    """
    segments = posexplode("shape").alias("level", "segment")
    exploded = shapes.select("shape_id", "node", "depth", "labels", "bad", segments)
    remaining_segments = exploded.filter(col("level") >= col("depth"))
    branches = _with_sibling_counts(remaining_segments, ["node", "level"], "segment")
    forks = aggregate_by_key(
        branches.filter(_differs_from_siblings(tree)), ["node"], fork=F.min("level")
    )

    template_segment = struct("level", coalesce("name", lit("*")).alias("name"))
    segment_names = (
        remaining_segments.join(materialize_to_parquet(forks), "node", "left")
        .filter(isnull("fork") | (col("level") <= col("fork")))
        .join(
            _select_named_branches(branches, tree), ["node", "level", "segment"], "left"
        )
        .groupBy("shape_id")
        .agg(sort_array(collect_list(template_segment))["name"].alias("names"))
    )
    return (
        shapes.join(segment_names, "shape_id", "left")
        .withColumn("template", concat_ws("/", "template", "names"))
        .withColumn("depth", col("depth") + zeroifnull(array_size("names")))
        .withColumn("node", _path_digest("host", "template"))
        .drop("names")
    )


def _select_named_branches(branches: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return the branches that are not merged into ``*``.

    ``name`` is the branch's own segment, or ``{worse}`` or ``{cleaner}`` if it is merged with other
    branches that differ in the same direction.
    """
    is_distinct = _differs_from_siblings(tree) | (col("siblings") == 0)
    is_worse = try_divide("bad", "labels") > try_divide("other_bad", "other_labels")
    side = when(is_worse, "{worse}").otherwise("{cleaner}")
    distinct_branches = branches.filter(is_distinct).withColumn("side", side)
    name = when(is_distinct, col("segment")).otherwise(col("side")).alias("name")
    by_side = _with_sibling_counts(
        distinct_branches, ["node", "level", "side"], "segment"
    )
    return by_side.select("node", "level", "segment", name)
