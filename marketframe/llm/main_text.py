"""Main text extraction from web pages by maximum subsequence segmentation.

Based on Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation" (2009): words
have positive scores and tags negative ones, and a linear scan finds the token span with the highest sum. A word scores
``P(content | kind)``, and a tag is penalized by ``TAG_COST * (1 - P(content | kind))``.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, length, lit, regexp_count, regexp_like, split

from marketframe.llm.batches import apply_text_udf
from marketframe.llm.markup import join_text_blocks
from marketframe.llm.page_tokens import tokenize_page
from marketframe.llm.tables import bounded_sample, sanitize_text
from marketframe.operators.partitioning import repartition_if_small

TAG_COST = 3.25
SAMPLE_PAGES = 1000

# Prior probability that a token of each kind is content, followed by the prior's strength as a pseudocount.
PRIOR_PROBABILITIES = {
    "word:paragraph": 0.9,
    "word:heading": 0.8,
    "word:item": 0.6,
    "word:loose": 0.6,
    "word:link": 0.1,
    "word:outside": 0.001,
    "word:chrome": 0.001,
    "tag:story": 0.999,
    "tag:inline": 0.95,
    "tag:paragraph": 0.95,
    "tag:heading": 0.9,
    "tag:item": 0.85,
    "tag:link": 0.7,
    "tag:chrome": 0.2,
    "tag:layout": 0.1,
}
_PRIOR_TOKENS = 200


def compute_token_weights(
    token_counts: Mapping[str, tuple[int, int]] | None = None,
) -> dict[str, float]:
    """Compute each token kind's weight from its (content, total) counts, smoothed towards the prior."""
    weights = {}
    for kind, prior in PRIOR_PROBABILITIES.items():
        n_content, n_total = (token_counts or {}).get(kind, (0, 0))
        probability = (n_content + prior * _PRIOR_TOKENS) / (n_total + _PRIOR_TOKENS)
        weights[kind] = (
            probability if kind.startswith("word:") else TAG_COST * (probability - 1)
        )
    return weights


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the maximum-sum slice, preferring the first and shortest on ties. Empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, index + 1)
            best_sum = running_sum
    return best_span


def label_by_markup(pages: DataFrame, sample_size: int = SAMPLE_PAGES) -> DataFrame:
    """Sample up to ``sample_size`` pages and label the content span of those with exactly one ``article`` element.

    ``content_start`` and ``content_end`` (exclusive) are the code point offsets of the element's content in ``html``.
    """
    open_tag = lit(r"(?i)<article(?:\s[^<>]*)?>")
    close_tag = lit(r"(?i)</article\s*>")
    sample = bounded_sample(pages.select("page_id", "html"), "page_id", sample_size)
    articles = sample.select(sanitize_text("html").alias("html")).filter(
        regexp_count("html", open_tag) == 1
    )
    start = length("html") - length(get(split("html", open_tag, 2), 1))
    end = length(get(split("html", close_tag, 2), 0))
    return articles.filter(regexp_like("html", close_tag)).withColumns(
        {"content_start": start, "content_end": end}
    )


def _count_token_kinds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count content and total tokens by kind, using story detection only for the kinds that depend on it."""
    content_counts = Counter()
    total_counts = Counter()
    for page, start, end in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        story_tokens = [
            token
            for token in tokenize_page(page)
            if token.kind in ("word:outside", "tag:story")
        ]
        for token in tokenize_page(page, use_story=False) + story_tokens:
            total_counts[token.kind] += token.count
            content_counts[token.kind] += token.count * (
                start <= token.position < end and token.kind != "word:chrome"
            )
    for kind in total_counts:
        yield pa.record_batch(
            {
                "kind": [kind],
                "inside": [content_counts[kind]],
                "total": [total_counts[kind]],
            }
        )


def fit_token_weights(labelled_pages: DataFrame) -> dict[str, float]:
    """Fit weights on pages with ``html``, ``content_start`` and ``content_end``. Empty input yields the prior."""
    valid_pages = labelled_pages.select(
        sanitize_text("html").alias("html"), "content_start", "content_end"
    ).dropna()
    counts = valid_pages.mapInArrow(
        _count_token_kinds, "kind string, inside bigint, total bigint"
    )
    counts_by_kind = counts.groupBy("kind").sum("inside", "total").collect()
    return compute_token_weights(
        {kind: (n_content, n_total) for kind, n_content, n_total in counts_by_kind}
    )


def extract_page_text(page: str, weights: Mapping[str, float]) -> str:
    """Return the full blocks overlapping the top-scoring span, one per line, excluding ads and other page chrome."""
    tokens = tokenize_page(page)
    start, stop, _ = find_max_subarray(
        weights[token.kind] * token.count for token in tokens
    ).indices(len(tokens))
    while start and not tokens[start - 1].ends_block:
        start -= 1
    while 0 < stop < len(tokens) and not tokens[stop].ends_block:
        stop += 1
    return join_text_blocks(
        (token.text, token.name)
        for token in tokens[start:stop]
        if token.kind != "word:chrome"
    )


def main_text(html: Column | str, weights: Mapping[str, float]) -> Column:
    """Apply ``extract_page_text`` to a column of HTML pages."""
    return apply_text_udf(
        lambda pages: pa.array(
            [extract_page_text(page, weights) for page in pages.to_pylist()]
        ),
        html,
        "string",
    )


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_chars`` per page. ``weights`` defaults to the prior.

    HTML entities are decoded and whitespace within a block is collapsed. Null or empty HTML and pages containing only
    chrome produce empty text; long or malformed pages are parsed in full. Rows are processed independently, so null ids
    and duplicate rows are preserved and empty input produces empty output. Other columns are ignored.
    """
    input_pages = repartition_if_small(
        pages.select("page_id", "url", "html"), "page_id"
    )
    texts = input_pages.select(
        "page_id",
        "url",
        main_text("html", weights or compute_token_weights()).alias("text"),
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))
