"""The main text of web pages, by classifying their blocks in two passes (Pomikálek, 2011).

The first pass judges each block by its link density, length and stop-word density. It decides the
clear cases and leaves short and doubtful blocks open. In the second, these take their label from
the nearest decided blocks on both sides.

The markup is further evidence, which prose can outweigh. On a page in a language whose stop words
are not known, length and link density decide alone.

Python only cuts a page into blocks. Both passes are array expressions, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    inline_outer,
    lit,
    ltrim,
    repeat,
    rpad,
    split,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from bintally.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    HEADING_TAGS,
    MAIN,
    UNMARKED,
    parse_blocks,
)
from bintally.llm.text import STOP_WORDS, clean_text
from bintally.llm.workers import iter_text_chunks, prepare_workers

# The labels of the first pass. Those of a page are spelt as one string.
_GOOD = "G"
_BAD = "B"
_NEAR_GOOD = "N"
_SHORT = "S"

_BLOCKS_SCHEMA = (
    "array<struct<text: string, size: int, n_words: int, n_stop_words: int, link_chars: int,"
    " tag: string, zone: string, container: int, article: int, under_title: boolean>>"
)


@dataclass(frozen=True)
class BlockRules:
    """The limits of the first pass.

    Attributes:
        max_link_density: The share of characters in links above which a block is bad.
        max_article_link_density: The same inside an article element, where prose has more links.
        short_chars: A block with fewer characters cannot be judged alone.
        long_chars: A good block has at least this many.
        low_stop_density: The share of stop words below which a block is not prose.
        high_stop_density: The share that a good block has.
    """

    max_link_density: float = 0.25
    max_article_link_density: float = 0.6
    short_chars: int = 70
    long_chars: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Column, knows_language: Column) -> Column:
        """Judge a block alone. In the text of an article element, only links make it bad."""
        length = block["size"]
        in_article = block["zone"] == ARTICLE
        stop_density = when(knows_language, _stop_word_density(block)).otherwise(1)
        is_prose = (length >= self.long_chars) & (
            stop_density >= self.high_stop_density
        )
        return (
            when(self.is_boilerplate(block), _BAD)
            .when(is_prose, _GOOD)
            .when(_is_copyright_notice(block), _BAD)
            .when(in_article, _NEAR_GOOD)
            .when(
                (length < self.short_chars) | block["tag"].isin(*HEADING_TAGS), _SHORT
            )
            .when(stop_density >= self.low_stop_density, _NEAR_GOOD)
            .otherwise(_BAD)
        )

    def knows_language(self, blocks: Column) -> Column:
        """Whether most of a page's longer text has the stop words of prose."""

        def add_vote(total: Column, block: Column) -> Column:
            is_telling = (block["size"] >= self.short_chars) & ~self.is_boilerplate(
                block
            )
            side = when(
                _stop_word_density(block) >= self.low_stop_density, 1
            ).otherwise(-1)
            return total + when(is_telling, side * block["size"]).otherwise(0)

        return aggregate(blocks, lit(0).cast("long"), add_vote) > 0

    def is_boilerplate(self, block: Column) -> Column:
        in_article = block["zone"].isin(ARTICLE, MAIN)
        limit = when(in_article, self.max_article_link_density).otherwise(
            self.max_link_density
        )
        link_density = block["link_chars"] / F.length(block["text"])
        return (block["zone"] == FURNITURE) | (link_density > limit)


def _stop_word_density(block: Column) -> Column:
    return block["n_stop_words"] / block["n_words"]


def _is_copyright_notice(block: Column) -> Column:
    """Whether a block is the page's copyright line, rather than one that an article quotes."""
    return block["text"].contains("©") & (
        block["article"].isNull() | block["container"].isNull()
    )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the article from rows of ``page_id``, ``url`` and ``html``.

    Returns, for each row: ``page_id``, ``url``, the ``text``, its ``n_chars``, and ``n_blocks`` and
    ``n_kept_blocks``. Character references are decoded, white space inside a block is one space,
    and the kept blocks are joined in page order by an empty line.

    Null, empty and broken pages give what text they have, which may be none. Each row is handled
    alone, whether its id is null or repeats. If no block is good by itself, the page's longest
    doubtful block is taken to be, and of equally long ones the first. No rows give none, and other
    columns, whatever their names, are not read.
    """

    def text_if_good(block: Column, label: Column) -> Column:
        return when(label == _GOOD, block["text"])

    labels = split(resolve_labels_by_context(concat_ws("", "blocks.label")), "")
    return (
        _label_blocks(_split_into_blocks(pages, rules.stop_words), rules)
        .withColumn("kept", array_compact(zip_with("blocks", labels, text_if_good)))
        .withColumn("text", concat_ws("\n\n", "kept"))
        .select(
            "page_id",
            "url",
            "text",
            F.length("text").cast("long").alias("n_chars"),
            "n_blocks",
            F.size("kept").alias("n_kept_blocks"),
        )
    )


def resolve_labels_by_context(labels: Column) -> Column:
    """The second pass: turn every open label in a page's string of labels into good or bad.

    Open blocks between two good ones are good, and between two bad ones bad; the edges of the page
    are bad. Between a good and a bad one, they are good as far as the last near-good block.
    """

    def settle(stretch: Column) -> Column:
        size = F.length(stretch)
        lead = size - F.length(ltrim(stretch, lit(_SHORT)))
        good = F.length(trim(stretch, lit(_SHORT)))
        marks = concat(repeat(lit(_BAD), lead), repeat(lit(_GOOD), good))
        return rpad(when(stretch.contains(_GOOD), marks).otherwise(""), size, _BAD)

    return array_join(transform(split(labels, _BAD), settle), _BAD)


def _split_into_blocks(pages: DataFrame, stop_words: frozenset[str]) -> DataFrame:
    prepare_workers(pages.sparkSession)
    blocks_type = DataType.fromDDL(_BLOCKS_SCHEMA)
    arrow_type = to_arrow_type(blocks_type)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, htmls in iter_text_chunks(batches):
            blocks = pa.array(
                [parse_blocks(html, stop_words) for html in htmls], arrow_type
            )
            yield rows.drop_columns("text").append_column("blocks", blocks)

    rows = pages.select(
        "page_id", col("url").cast("string"), clean_text("html").alias("text")
    )
    schema = StructType([*rows.drop("text").schema, StructField("blocks", blocks_type)])
    return rows.mapInArrow(cut, schema).withColumn("n_blocks", F.size("blocks"))


def _is_title(block: Column) -> Column:
    return (block["tag"] == "h1") & (block["label"] != _BAD)


def _summarise_page(blocks: Column) -> Column:
    """What the labelled blocks say about their page.

    That is its ``heart``, the containers in which prose ``flows``, whether the heart's container
    ``gathers`` several blocks, the ``articles`` that have a title, whether the page ``is_titled``,
    with most of its prose or several good blocks under one, and the index of its ``last_good``.
    """

    def claim(block: Column, index: Column) -> Column:
        """A block's claim to be the heart of the page. An article's title or prose has the best."""
        is_good = block["label"] == _GOOD
        in_article = block["zone"].isin(ARTICLE, MAIN)
        merits = struct(
            (in_article & (is_good | _is_title(block))).alias("is_no_teaser"),
            is_good.alias("is_good"),
            in_article.alias("in_article"),
            _is_title(block).alias("is_title"),
            F.length(block["text"]).alias("length"),
            (-index).alias("earliness"),
            block["container"].alias("container"),
        )
        return when(block["label"].isin(_GOOD, _NEAR_GOOD) | _is_title(block), merits)

    def towards_title(block: Column) -> Column:
        return when(block["under_title"], 1).otherwise(-1) * F.length(block["text"])

    def index_if_good(block: Column, index: Column) -> Column:
        return when(block["label"] == _GOOD, index)

    heart = array_max(transform(blocks, claim))
    good = F.filter(blocks, lambda block: block["label"] == _GOOD)
    flows = array_distinct(array_append(good["container"], heart["container"]))
    lead = aggregate(good, lit(0), lambda chars, block: chars + towards_title(block))
    is_titled = (lead > 0) | (
        F.size(F.filter(good, lambda block: block["under_title"])) > 1
    )
    apart = array_remove(blocks["container"], heart["container"])
    return struct(
        heart.alias("heart"),
        flows.alias("flows"),
        (array_size(blocks) - array_size(apart) > 1).alias("gathers"),
        array_compact(F.filter(blocks, _is_title)["article"]).alias("articles"),
        is_titled.alias("is_titled"),
        zeroifnull(array_max(transform(blocks, index_if_good))).alias("last_good"),
    )


def _label_blocks(pages: DataFrame, rules: BlockRules) -> DataFrame:
    """Label each block, and let the structure of the page say which doubtful ones are prose."""
    blocks = col("blocks")

    def with_label(block: Column) -> Column:
        return block.withField("label", rules.label(block, col("knows_language")))

    # Generated columns are not inlined into the lambdas below, to be computed for every block.
    surveyed = pages.withColumn(
        "knows_language", explode(array(rules.knows_language(blocks)))
    )
    labelled = surveyed.withColumn("blocks", transform(blocks, with_label))
    with_facts = labelled.select("*", inline_outer(array(_summarise_page(blocks))))

    def in_context(block: Column, index: Column) -> Column:
        following = get(blocks, index + 1)["label"]
        # Where the prose is gathered in one place, doubtful text elsewhere needs good neighbours.
        stands_apart = coalesce("gathers", lit(False)) & (block["zone"] != ARTICLE)
        leads_on = when(stands_apart, following == _GOOD).otherwise(following != _BAD)
        heads_text = block["tag"].isin(*HEADING_TAGS) & leads_on
        is_prose = array_contains("flows", block["container"]) | heads_text
        # On a titled page the title is good, and what is not under it needs good neighbours.
        is_unsure = block["zone"].isin(UNMARKED, MAIN) & (block["label"] != _BAD)
        goes_by_title = col("is_titled") & is_unsure
        titles_text = _is_title(block) & (
            (block["zone"] == MAIN) | ~col("heart.in_article")
        )
        label = (
            when(goes_by_title & ~block["under_title"], _SHORT)
            .when(goes_by_title & titles_text, _GOOD)
            .when((index == -col("heart.earliness")) | (block["label"] == _GOOD), _GOOD)
            .when(
                is_prose & ~rules.is_boilerplate(block) & ~_is_copyright_notice(block),
                _NEAR_GOOD,
            )
            .when(stands_apart & (block["label"] == _NEAR_GOOD), _SHORT)
            .otherwise(block["label"])
        )
        return block.withField("label", when(is_aside(block), _BAD).otherwise(label))

    def is_aside(block: Column) -> Column:
        """Whether the markup puts the page's article somewhere else."""
        elsewhere = ~array_contains("articles", coalesce(block["article"], lit(-1)))
        outside = (
            col("heart.in_article") & (block["zone"] == UNMARKED) & ~_is_title(block)
        )
        return when(F.size("articles") > 0, elsewhere).otherwise(outside)

    def interrupts(block: Column, index: Column) -> Column:
        """Whether a block is dropped without parting the text around it, as an inset advert is."""
        amid_prose = block["under_title"] & (index < col("last_good"))
        is_inset = amid_prose & (block["zone"] == FURNITURE)
        return (block["label"] == _BAD) & (
            is_inset | coalesce("heart.in_article", lit(False))
        )

    revised = transform(blocks, in_context)
    running = F.filter(revised, lambda block, index: ~interrupts(block, index))
    return with_facts.withColumn("blocks", running)
