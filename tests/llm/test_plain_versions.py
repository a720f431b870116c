"""Compare each algorithm with a naive per-document, per-block or per-weight reference."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bintally.llm import convnet, queries
from bintally.llm.convnet import ConvNet, ConvNetConfig
from bintally.llm.ftrl import FtrlConfig, SoftmaxLearner
from bintally.llm.html_text import BlockRules, extract_main_text
from bintally.llm.quality import BAD, GOOD, LabelModel
from bintally.llm.url_filter import TemplateTreeConfig, learn_templates
from tests.support import to_multiset, create_df


def test_em_on_vote_patterns_matches_per_document_em():
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random((2000, 1)) < 0.7, GOOD, BAD)
    is_correct = rng.random((2000, 4)) < [0.95, 0.85, 0.75, 0.65]
    all_votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((2000, 4)) < 0.8
    )

    votes = all_votes[all_votes.any(axis=1)]
    good_votes = votes == GOOD
    bad_votes = votes == BAD
    posterior = 0.5 ** bad_votes.sum(axis=1)
    for _ in range(1000):
        prior = (posterior.sum() + 1) / (len(posterior) + 2)
        acc_good = (posterior @ good_votes + 7) / (
            posterior @ (good_votes | bad_votes) + 10
        )
        acc_bad = ((1 - posterior) @ bad_votes + 7) / (
            (1 - posterior) @ (good_votes | bad_votes) + 10
        )
        joint_good = prior * (
            acc_good**good_votes * (1 - acc_good) ** bad_votes
        ).prod(axis=1)
        joint_bad = (1 - prior) * (
            acc_bad**bad_votes * (1 - acc_bad) ** good_votes
        ).prod(axis=1)
        posterior = joint_good / (joint_good + joint_bad)

    model = LabelModel.fit(Counter(map(tuple, all_votes.tolist())), 4)
    fitted_params = [model.good_share, *model.on_good, *model.on_bad]
    assert fitted_params == pytest.approx([prior, *acc_good, *acc_bad], abs=1e-6)


@pytest.mark.parametrize("word_count", [1, 2, 23])
def test_forward_pass_matches_naive_convolution(monkeypatch, word_count):
    monkeypatch.setattr(convnet, "_PLACES_AT_ONCE", 7)
    config = ConvNetConfig(buckets=50)
    rng = np.random.default_rng(word_count)
    network = ConvNet(config)
    bucket_ids = rng.integers(50, size=(3, word_count))
    network.embeddings[:] = rng.normal(size=network.embeddings.shape)

    word_vectors = network.embeddings[bucket_ids].mean(axis=0)
    log_odds = 0.0
    for filter_idx, width in enumerate(np.repeat(config.widths, config.filters)):
        taps = network.kernels[filter_idx].reshape(-1, config.dimensions)[:width]
        activations = [
            max(
                sum(tap @ vector for tap, vector in zip(taps, word_vectors[pos:]))
                + network.biases[filter_idx],
                0,
            )
            for pos in range(word_count + config.pooled)
        ]
        log_odds += (
            network.output[:, filter_idx]
            @ sorted(activations, reverse=True)[: config.pooled]
        )
    expected = 1 / (1 + math.exp(-log_odds))
    assert network.forward(bucket_ids).probability == pytest.approx(expected, abs=1e-5)


def test_learner_matches_published_per_coordinate_ftrl_update():
    config = FtrlConfig(l1=0.3, l2=0.1)
    rng = random.Random(0)
    learner = SoftmaxLearner(30, 3, config)
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(key: tuple[int, int]) -> float:
        if abs(z[key]) <= config.l1:
            return 0.0
        denominator = (config.beta + math.sqrt(n[key])) / config.alpha + config.l2
        return -(z[key] - math.copysign(config.l1, z[key])) / denominator

    for _ in range(60):
        values = {feature: rng.random() for feature in rng.sample(range(30), 4)}
        label = min(values) % 3
        learner.learn(np.array(list(values)), np.array(list(values.values())), label)
        exp_logits = [
            math.exp(sum(x * compute_weight((f, k)) for f, x in values.items()))
            for k in range(3)
        ]
        for key in product(values, range(3)):
            gradient = values[key[0]] * (
                exp_logits[key[1]] / sum(exp_logits) - (key[1] == label)
            )
            sigma = (math.sqrt(n[key] + gradient**2) - math.sqrt(n[key])) / config.alpha
            z[key] += gradient - sigma * compute_weight(key)
            n[key] += gradient**2

    expected = np.array([[compute_weight((f, k)) for k in range(3)] for f in range(30)])
    features, weights = learner.sparse_weights()
    assert (expected == 0).any() and list(features) == list(
        np.flatnonzero(expected.any(axis=1))
    )
    assert weights == pytest.approx(expected[features], abs=1e-3)


def reference_templates(
    pages: list[tuple], config: TemplateTreeConfig, template: tuple = ()
) -> dict:
    """Recursively map each URL shape to its template, given (shape, is_bad) pairs."""

    def is_distinct(segment: str, candidates: list[str]) -> bool:
        segment_labels = [is_bad for _, is_bad in branches[segment]]
        other_labels = [
            is_bad
            for other in candidates
            if other != segment
            for _, is_bad in branches[other]
        ]
        pooled_rate = np.mean(segment_labels + other_labels)
        if (
            not other_labels
            or pooled_rate in (0, 1)
            or len(segment_labels) < config.least_labels
        ):
            return not other_labels
        variance = (
            pooled_rate
            * (1 - pooled_rate)
            * (1 / len(segment_labels) + 1 / len(other_labels))
        )
        return (
            np.mean(segment_labels) - np.mean(other_labels)
        ) ** 2 / variance >= config.distinct_at

    branches = defaultdict(list)
    children = defaultdict(list)
    templates = {}
    for shape, is_bad in pages:
        if len(shape) == len(template):
            templates[shape] = "/" + "/".join(template)
        else:
            branches[shape[len(template)]].append((shape, is_bad))
    labels = [
        is_bad for branch_pages in branches.values() for _, is_bad in branch_pages
    ]
    risk_groups = {
        segment: (
            "{worse}"
            if np.mean([is_bad for _, is_bad in branch_pages]) > np.mean(labels)
            else "{cleaner}"
        )
        for segment, branch_pages in branches.items()
        if is_distinct(segment, list(branches))
    }
    for segment, branch_pages in branches.items():
        group_segments = [
            other
            for other in risk_groups
            if risk_groups[other] == risk_groups.get(segment)
        ]
        is_literal = group_segments and is_distinct(segment, group_segments)
        children[
            segment if is_literal else risk_groups.get(segment, "*")
        ] += branch_pages
    for name, child_pages in children.items():
        templates |= reference_templates(child_pages, config, (*template, name))
    return templates


def test_template_tree_matches_recursive_reference(spark):
    rng = random.Random(0)
    risks = {"a": 0.05, "b": 0.1, "c": 0.5, "d": 0.9, "e": 1.0}
    shapes = [tuple(rng.choices("abcde", k=rng.randrange(4))) for _ in range(2000)]
    pages = [
        (shape, rng.random() < math.prod(map(risks.get, shape[:2]))) for shape in shapes
    ]
    schema = "host string, shape array<string>, is_bad boolean"
    templates_df = learn_templates(
        create_df(spark, schema, [("", list(shape), is_bad) for shape, is_bad in pages])
    )
    expected = reference_templates(pages, TemplateTreeConfig())
    assert len(set(expected.values())) > 10
    assert to_multiset(templates_df.select("shape", "template")) == to_multiset(
        expected.items()
    )


def test_url_job_blocks_low_quality_section_including_unlabelled_pages(spark, tmp_path):
    # These URLs are synthetic.
    urls = [f"https://example.net/{'wiki' if n % 3 else 'tag'}/{n}" for n in range(300)]
    labels = [{"doc_id": n, "quality": int(n % 3 > 0), "toxic": 0} for n in range(200)]
    pq.write_table(
        pa.table({"page_id": range(300), "url": urls}), tmp_path / "pages.parquet"
    )
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    verdicts_df = queries.url_verdicts(spark, str(tmp_path)).select(
        "page_id", "verdict"
    )
    assert to_multiset(verdicts_df) == to_multiset(
        (n, "allow" if n % 3 else "block") for n in range(300)
    )


def reference_block_labels(
    blocks: list[tuple[list[str], int]], rules: BlockRules
) -> list[str]:
    """Return the first-pass label of each block, given as (words, number of linked words)."""
    sizes = [len(" ".join(words)) for words, _ in blocks]
    stop_densities = [
        sum(word in rules.stop_words for word in words) / len(words)
        for words, _ in blocks
    ]
    link_densities = [
        len("".join(words[:n])) / size for (words, n), size in zip(blocks, sizes)
    ]
    features = list(zip(sizes, stop_densities, link_densities))
    votes = [
        size if stop_density >= rules.low_stop_density else -size
        for size, stop_density, link_density in features
        if size >= rules.short_chars and link_density <= rules.max_link_density
    ]

    def classify_block(size: int, stop_density: float, link_density: float) -> str:
        if link_density > rules.max_link_density:
            return "bad"
        if size < rules.short_chars:
            return "short"
        if size >= rules.long_chars and stop_density >= rules.high_stop_density:
            return "good"
        return "doubtful" if stop_density >= rules.low_stop_density else "bad"

    labels = [
        classify_block(size, stop if sum(votes) > 0 else 1, link)
        for size, stop, link in features
    ]
    doubtful_indices = [
        index for index, label in enumerate(labels) if label == "doubtful"
    ]
    if doubtful_indices and "good" not in labels:
        labels[max(doubtful_indices, key=sizes.__getitem__)] = "good"
    return labels


def reference_main_text(blocks: list[tuple[list[str], int]], rules: BlockRules) -> str:
    labels = reference_block_labels(blocks, rules)

    def find_nearest_labels(index: int, *ignored_labels: str) -> list[str]:
        sides = labels[index::-1], labels[index:]
        return [
            next((label for label in side if label not in ignored_labels), "bad")
            for side in sides
        ]

    return "\n\n".join(
        " ".join(words)
        for index, (words, _) in enumerate(blocks)
        if "good" in find_nearest_labels(index, "short", "doubtful")
        and "bad" not in find_nearest_labels(index, "short")
    )


@pytest.mark.parametrize(
    "rules",
    [
        BlockRules(),
        BlockRules(0.4, short_chars=20, long_chars=60, high_stop_density=0.25),
    ],
    ids=["default limits", "other limits"],
)
def test_extraction_without_semantic_markup_uses_block_features_and_neighbours(
    spark, rules
):
    def generate_block() -> tuple[list[str], int]:
        stop_density = rng.choice([0, 0.1, 0.2, 0.5])
        weights = [stop_density] * 2 + [1 - stop_density] * 2
        word_count = rng.choice([1, 4, 10, 14, 38, 50]) + rng.randrange(3)
        words = rng.choices(["the", "of", "ferry", "bell"], weights, k=word_count)
        return words, int(word_count * rng.choice([0, 0, 0, 0.3, 0.5]))

    def render_html(words: list[str], link_count: int) -> str:
        links = [f"<a href='/'>{word}</a>" for word in words[:link_count]]
        return f"<div>{' '.join(links + words[link_count:])}</div>"

    rng = random.Random(0)
    pages = [[generate_block() for _ in range(rng.randrange(12))] for _ in range(1500)]
    rows = [
        (n, None, "".join(render_html(*block) for block in blocks))
        for n, blocks in enumerate(pages)
    ]
    result_df = extract_main_text(
        create_df(spark, "page_id long, url string, html string", rows), rules
    )
    expected = [reference_main_text(blocks, rules) for blocks in pages]
    assert 0 < expected.count("") < len(pages) / 2
    assert to_multiset(result_df.select("page_id", "text")) == to_multiset(
        enumerate(expected)
    )
