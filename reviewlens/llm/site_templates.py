"""Extract the main text of web pages by removing site templates, the markup repeated across a host's pages.

Each block element's subtree is hashed, Spark counts the hashes per host, and subtrees found on many pages are
removed. Boilerplate that varies between pages, such as ads and comments, cannot be detected by frequency and is
removed based on the page's own markup instead (see ``html_tree``).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from reviewlens.llm.html_tree import Page
from reviewlens.llm.tasks import (
    Batches,
    Columns,
    iter_bounded_blocks,
    map_batches,
    map_texts,
    sanitise_text,
)
from reviewlens.operators.skew import join_with_skew_handling
from reviewlens.runtime import materialize_to_parquet

MIN_PAGES = 5
ARTICLE_SHARE = 0.7

# Templates with at least this share are joined as one array per host. Rarer ones are joined by row, with the same result.
_MIN_COMMON_TEMPLATE_SHARE = 0.1
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"


def extract_host(url: Column) -> Column:
    """Return the lowercase host of ``url`` without user info or port, or null if there is no host."""
    return nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))


def find_templates(pages: DataFrame, *, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return ``(host, subtree, share)`` for subtrees on at least ``min_pages`` of a host's pages, regardless of share.

    Pages with the same main text count once, so a heavily duplicated article is not mistaken for a template.
    All counts are pre-aggregated before the shuffle, and no aggregation sends an entire host to one task.
    """
    pages_with_host = pages.select(
        extract_host(col("url")).alias("host"), "html"
    ).filter(col("host").isNotNull())
    outlines = materialize_to_parquet(
        map_texts(
            pages_with_host,
            ["host"],
            "html",
            _extract_outlines,
            "article long, subtrees array<long>",
        )
    )
    count_exprs = count("*").alias("pages"), count_distinct("article").alias("articles")
    host_counts = materialize_to_parquet(
        outlines.groupBy("host")
        .agg(*count_exprs)
        .toDF("host", "host_pages", "host_articles")
    )
    by_subtree = outlines.select(
        "host", "article", explode("subtrees").alias("subtree")
    ).groupBy("host", "subtree")
    recurring = by_subtree.agg(*count_exprs).filter(col("articles") >= min_pages)
    share = least(
        col("pages") / col("host_pages"), col("articles") / col("host_articles")
    )
    joined = join_with_skew_handling(
        recurring,
        host_counts,
        "host",
        "inner",
        unique_lookup=True,
        key_profile=outlines,
    )
    return joined.select("host", "subtree", share.alias("share"))


def extract_main_text(
    pages: DataFrame, templates: DataFrame, *, article_share: float = ARTICLE_SHARE
) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)`` row, with its host's ``templates`` removed.

    Paragraphs, headings and ``<article>`` contents are removed only if their share is at least ``article_share``.
    Character references are decoded, and whitespace and block boundaries are collapsed to single spaces.

    Null HTML yields empty text; malformed and long HTML is parsed in full. Pages whose URL has no host match no
    templates. Ids are passed through, so they may be null or duplicated. Other columns are ignored, and empty
    input produces an empty result.
    """
    templates = materialize_to_parquet(templates)
    is_common = col("share") >= min(_MIN_COMMON_TEMPLATE_SHARE, article_share)
    # Each host's array size is bounded by its average number of blocks per page divided by the share threshold.
    by_host = (
        templates.filter(is_common)
        .groupBy("host")
        .agg(
            collect_list("subtree").alias("recurring"),
            collect_list(when(col("share") >= article_share, col("subtree"))).alias(
                "ubiquitous"
            ),
        )
    )
    pages_with_host = pages.select(
        "page_id",
        "url",
        sanitise_text("html").alias("text"),
        extract_host(col("url")).alias("host"),
    )
    joined = join_with_skew_handling(
        pages_with_host, materialize_to_parquet(by_host), "host", unique_lookup=True
    )
    output_schema = pages_with_host.drop("host").schema
    subtree_schema = StructType.fromDDL(
        "undecided array<long>, recurring array<long>, ubiquitous array<long>"
    )
    drafts = map_batches(
        joined,
        _extract_draft_texts,
        StructType(output_schema.fields + subtree_schema.fields),
    )
    drafts = materialize_to_parquet(
        drafts.withColumn("row", monotonically_increasing_id())
    )
    is_final = size("undecided") == 0
    pending = _with_rare_templates(
        drafts.filter(~is_final), templates.filter(~is_common)
    )
    return (
        drafts.filter(is_final)
        .select(output_schema.names)
        .unionByName(map_batches(pending, _strip_templates, output_schema))
    )


def _with_rare_templates(drafts: DataFrame, templates: DataFrame) -> DataFrame:
    """Extend each page's ``recurring`` array with the ``undecided`` subtrees that match its host's ``templates``."""
    join_key = xxhash64("host", "subtree").alias("key")
    candidates = drafts.select(
        "row",
        extract_host(col("url")).alias("host"),
        explode("undecided").alias("subtree"),
    )
    candidates = candidates.select(join_key, "row", "subtree")
    matches = join_with_skew_handling(
        candidates, templates.select(join_key), "key", "inner", unique_lookup=True
    )
    by_page = matches.groupBy("row").agg(collect_list("subtree").alias("rare"))
    recurring = concat("recurring", coalesce("rare", array())).alias("recurring")
    return drafts.join(by_page, "row", "left").select(
        "page_id", "url", "text", recurring, "ubiquitous"
    )


def _extract_outlines(sources: pa.Array) -> Columns:
    article_hashes, subtree_hashes = [], []
    for page in map(Page, sources.to_pylist()):
        article_hashes.append(xxh3_64_intdigest(page.main_text().encode()) >> 1)
        subtree_hashes.append(page.block_digests())
    return article_hashes, subtree_hashes


def _iter_sources_and_templates(
    block: pa.RecordBatch,
) -> Iterator[tuple[str, set[int], set[int]]]:
    for source, recurring, ubiquitous in zip(
        *(block[name].to_pylist() for name in ("text", "recurring", "ubiquitous"))
    ):
        yield source, set(recurring or ()), set(ubiquitous or ())


def _extract_draft_texts(batches: Batches) -> Iterator[Columns]:
    """Yield each page's text if no other template can change it, otherwise its HTML and the subtrees to look up."""
    for block in iter_bounded_blocks(batches):
        rows = []
        for source, recurring, ubiquitous in _iter_sources_and_templates(block):
            text, undecided = Page(source).draft(recurring, ubiquitous)
            rows.append(
                (source, undecided, list(recurring), list(ubiquitous))
                if undecided
                else (text, [], [], [])
            )
        yield block["page_id"], block["url"], *zip(*rows)


def _strip_templates(batches: Batches) -> Iterator[Columns]:
    for block in iter_bounded_blocks(batches):
        texts = [
            Page(source).main_text(recurring, ubiquitous)
            for source, recurring, ubiquitous in _iter_sources_and_templates(block)
        ]
        yield block["page_id"], block["url"], texts
