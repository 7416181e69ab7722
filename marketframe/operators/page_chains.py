"""Order each fetch task's pages by following their pagination tokens.

Each body is parsed once and staged; ordering uses only the links. Chains are ranked by pointer doubling: given the
first n pages in order and a pointer from every page to the one n ahead, each iteration finds the next n pages and
doubles n. Fetch tasks with up to ``MAX_PAGES_PER_ROW`` pages are ranked within a single row. Longer ones use joins,
so no Spark task has to hold an entire chain.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_repeat,
    ceil,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    log2,
    max_by,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from marketframe.functions.arrays import collect_ordered_list
from marketframe.functions.payloads import configure_json_parsing
from marketframe.operators.pages import (
    PAGE_VARIANT_SCHEMA,
    parse_page_body,
    record_time,
    task_records,
    with_task,
)
from marketframe.operators.partitioning import (
    with_columns_no_pushdown,
    repartition_if_small,
)
from marketframe.storage.scratch import checkpointed, stage_to_parquet

MAX_PAGES_PER_ROW = 65_536

_PAGE_KEY = ["task_id", "page_id"]


@dataclass(frozen=True)
class PageChains:
    """The resolved page order of each task, used to derive its records and progress.

    ``pages`` holds the parsed valid pages, ``tokens`` has one row per token a task attempted, and ``chained`` has one
    row per page in a task's chain.
    """

    tasks: DataFrame
    pages: DataFrame
    tokens: DataFrame
    chained: DataFrame

    def records(self) -> DataFrame:
        """Return each task's records as variants, with ``page_number`` and ``position``. Duplicates are kept."""
        # Page bodies compress so well that Spark would broadcast them. Hint a shuffle hash join so that the
        # narrow side is the build side held in memory.
        pages = self.pages.join(
            with_task(self.chained, self.tasks).hint("shuffle_hash"), _PAGE_KEY
        )
        page_columns = ["task_id", "symbol", "kind", "page_number", "page_id"]
        return pages.select(
            *page_columns,
            posexplode(task_records(col("page"))).alias("index", "record"),
        ).select(
            *page_columns,
            (col("index") + 1).alias("position"),
            record_time(col("record"), col("kind")).alias("record_time"),
            "record",
        )

    def progress(self) -> DataFrame:
        """Return the tasks with their ``state``: ``complete``, ``not_started``, ``stopped`` at a token, or ``loop``."""
        task_stats = (
            self.tokens.select("task_id", "page_id", "failures")
            .unionByName(self.chained.drop("page_id"), allowMissingColumns=True)
            .groupBy("task_id")
            .agg(
                count("page_number").alias("pages_read"),
                count("page_id").alias("good_tokens"),
                F.sum("failures").alias("failed_attempts"),
                max_by("next_token", "page_number").alias("last_token"),
                max_by("leads_on", "page_number").alias("leads_back"),
            )
        )
        pages_read = zeroifnull("pages_read")
        state = (
            when(pages_read == 0, "not_started")
            .when(col("last_token").isNull(), "complete")
            .when(col("leads_back"), "loop")
            .otherwise("stopped")
        )
        initial_token = (
            col("resume_token") if "resume_token" in self.tasks.columns else lit(None)
        )
        resume_token = when(state == "stopped", col("last_token")).when(
            state == "not_started", initial_token
        )
        progress_columns = {
            "state": state,
            "resume_token": resume_token,
            "pages_read": pages_read,
            "stray_pages": zeroifnull("good_tokens") - pages_read,
            "failed_attempts": zeroifnull("failed_attempts"),
        }
        task_progress = self.tasks.join(task_stats, "task_id", "left").withColumns(
            progress_columns
        )
        return task_progress.drop("good_tokens", "last_token", "leads_back")


def filter_incomplete_tasks(progress: DataFrame) -> DataFrame:
    """Return incomplete tasks, which can be resubmitted to continue from their ``resume_token``."""
    return progress.filter(col("state") != "complete").drop(
        "pages_read", "stray_pages", "failed_attempts"
    )


def resolve_page_chains(
    tasks: DataFrame, pages: DataFrame, max_pages_per_row: int = MAX_PAGES_PER_ROW
) -> PageChains:
    """Resolve each task's page chain from its first page, or from its ``resume_token`` if that column exists.

    If a token was attempted more than once, the latest valid page is used. A chain ends when the next token is
    missing, was already visited or has no valid page.
    """
    parsed_pages = with_columns_no_pushdown(
        repartition_if_small(configure_json_parsing(pages), *_PAGE_KEY),
        page=parse_page_body(PAGE_VARIANT_SCHEMA),
    )
    next_token = (
        try_element_at("page", lit("next_page_token"))
        .try_cast("string")
        .alias("next_token")
    )
    is_valid = col("page").isNotNull().alias("is_good")
    pages = stage_to_parquet(
        parsed_pages.select(*_PAGE_KEY, "page_token", next_token, is_valid, "page"),
        "parsed-pages",
        large_rows=True,
    )
    tokens = checkpointed(_summarize_token_attempts(tasks, pages))
    valid_pages = tokens.filter(col("page_id").isNotNull()).drop("failures")
    page_counts = valid_pages.groupBy("task_id").count()
    max_page_count = page_counts.agg(F.max("count")).first()[0] or 0
    if max_page_count <= max_pages_per_row:
        ranked_pages = _rank_pages_in_arrays(valid_pages)
    else:
        large_tasks = checkpointed(page_counts.filter(col("count") > max_pages_per_row))
        small_task_pages, large_task_pages = (
            valid_pages.join(large_tasks, "task_id", how)
            for how in ("left_anti", "left_semi")
        )
        ranked_pages = _rank_pages_in_arrays(small_task_pages).unionByName(
            _rank_pages_by_joins(large_task_pages, max_page_count)
        )
    return PageChains(
        tasks,
        pages.filter("is_good").select(*_PAGE_KEY, "page"),
        tokens,
        checkpointed(ranked_pages),
    )


def _summarize_token_attempts(tasks: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the latest valid page (if any), its next token and the failed attempt count per task and token."""
    valid_page_id = when(col("is_good"), col("page_id"))
    tokens = pages.groupBy("task_id", "page_token").agg(
        F.max(valid_page_id).alias("page_id"),
        max_by("next_token", valid_page_id).alias("next_token"),
        count_if(valid_page_id.isNull()).alias("failures"),
    )
    if "resume_token" not in tasks.columns:
        return tokens.withColumn("is_first", col("page_token").isNull())
    joined = tokens.join(tasks.select("task_id", "resume_token"), "task_id")
    return joined.withColumn(
        "is_first", col("page_token").eqNullSafe(col("resume_token"))
    ).drop("resume_token")


def _with_successor(valid_pages: DataFrame, id_column: str) -> DataFrame:
    """Add ``ahead``, the ``id_column`` value of each page's successor, and ``leads_on``, whether it has one."""
    successors = valid_pages.select(
        "task_id", col("page_token").alias("next_token"), col(id_column).alias("ahead")
    )
    return valid_pages.join(successors, ["task_id", "next_token"], "left").withColumn(
        "leads_on", col("ahead").isNotNull()
    )


def _rank_pages_in_arrays(valid_pages: DataFrame) -> DataFrame:
    """Collect each task's pages into one array and rank them by pointer doubling over the array indices."""
    indexed_pages = valid_pages.withColumn(
        "slot", row_number().over(Window.partitionBy("task_id").orderBy("page_id")) - 1
    )
    tasks = (
        _with_successor(indexed_pages, "slot")
        .groupBy("task_id")
        .agg(
            F.max(when(col("is_first"), col("slot"))).alias("first_slot"),
            collect_ordered_list(
                struct("page_id", "next_token", "leads_on", "ahead"), "slot"
            ).alias("slots"),
        )
    )

    def double_pointers(state: Column, _: Column) -> Column:
        def follow_pointers(indices: Column) -> Column:
            return transform(indices, lambda index: get(state["ahead"], index))

        return struct(
            concat(state["path"], follow_pointers(state["path"])).alias("path"),
            follow_pointers(state["ahead"]).alias("ahead"),
        )

    initial_state = struct(
        array("first_slot").alias("path"), col("slots.ahead").alias("ahead")
    )
    iterations = array_repeat(lit(0), ceil(log2(size("slots"))).cast("int"))
    # Remove duplicates caused by cycles and nulls from stepping past the end of a chain.
    path = array_compact(
        array_distinct(aggregate(iterations, initial_state, double_pointers)["path"])
    )
    ordered_pages = transform(path, lambda index: get("slots", index))
    exploded_pages = tasks.select(
        "task_id", posexplode(ordered_pages).alias("index", "page")
    )
    return exploded_pages.select(
        "task_id", "page.*", (col("index") + 1).alias("page_number")
    ).drop("ahead")


def _rank_pages_by_joins(valid_pages: DataFrame, max_page_count: int) -> DataFrame:
    """Rank pages by pointer doubling with self-joins, keeping one row per page.

    A cycle revisits a page with a higher page number, so the minimum is kept.
    """
    links = checkpointed(_with_successor(valid_pages, "page_id"))
    state = links.select(
        *_PAGE_KEY, "ahead", when(col("is_first"), 1).alias("page_number")
    )
    stride = 1
    while stride < max_page_count:
        active_pages = state.filter(col("ahead").isNotNull())
        reached_pages = active_pages.filter(col("page_number").isNotNull()).select(
            "task_id",
            col("ahead").alias("page_id"),
            (col("page_number") + stride).alias("page_number"),
        )
        next_pointers = active_pages.select(
            "task_id", col("page_id").alias("ahead"), col("ahead").alias("twice_ahead")
        )
        doubled_pointers = active_pages.join(
            next_pointers, ["task_id", "ahead"]
        ).select(*_PAGE_KEY, col("twice_ahead").alias("ahead"))
        state = checkpointed(
            state.drop("ahead")
            .unionByName(reached_pages)
            .unionByName(doubled_pointers, allowMissingColumns=True)
            .groupBy(*_PAGE_KEY)
            .agg(
                F.max("ahead").alias("ahead"), F.min("page_number").alias("page_number")
            )
        )
        stride *= 2
    page_numbers = state.filter(col("page_number").isNotNull()).drop("ahead")
    return links.select(*_PAGE_KEY, "next_token", "leads_on").join(
        page_numbers, _PAGE_KEY
    )
