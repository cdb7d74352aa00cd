"""Read raw response pages from the observation service and extract their documents.

A page's `body` should be a JSON object with a `results` array. A document is an object in that
array with an integer `id`. A page may be delivered more than once with the same `page_id`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    exists,
    from_json,
    lit,
    make_valid_utf8,
    posexplode_outer,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from fieldtally.functions.json_text import parse_object, extract_text_fields
from fieldtally.operators.joins import fits_broadcast
from fieldtally.schemas import ddl
from fieldtally.sources.scratch import checkpoint
from fieldtally.sources.tables import spread

PAGE_COLUMNS = ("page_id", "fetched_at", "project_slug")

# Page statuses. The first two are also quarantine reasons, as is REASON_NO_ID for an element.
STATUS_UNREADABLE = "unreadable"
STATUS_NO_RESULTS = "no_results"
STATUS_EMPTY = "empty"
STATUS_OK = "ok"
REASON_NO_ID = "no_id"


def read_response_files(
    spark: SparkSession, folder: str, project_slug: str | None
) -> DataFrame:
    """Read each saved response file as a page, using its modification time as `fetched_at`."""
    slug = lit(project_slug).cast("string")
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .select(
            xxhash64("path", "modificationTime", slug).alias("page_id"),
            col("modificationTime").alias("fetched_at"),
            slug.alias("project_slug"),
            make_valid_utf8(col("content").cast("string")).alias("body"),
        )
    )


def flatten_unique_pages(
    pages: DataFrame, flatten: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate pages and apply `flatten`, which must return rows keyed by `page_id` and `pos`.

    Duplicates are detected by ID alone, and only their bodies are shuffled. If there are too many
    IDs to broadcast, deduplication runs after `flatten`, on only the columns it retains. Jobs that
    already keep one version per ID do not need this step.
    """
    counts = pages.groupBy("page_id").count()
    duplicate_ids = checkpoint(counts.filter(col("count") > 1).select("page_id"))
    if not fits_broadcast(duplicate_ids):
        return flatten(spread(pages)).dropDuplicates(["page_id", "pos"])
    unique_pages = spread(pages).join(broadcast(duplicate_ids), "page_id", "left_anti")
    duplicate_pages = pages.join(broadcast(duplicate_ids), "page_id", "left_semi")
    return flatten(unique_pages.union(duplicate_pages.distinct()))


def parse_pages(pages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add each page's `status` and its `results`, an array of structs with the given fields.

    Elements that are not valid documents keep their position in the array and have a null `id`.
    """
    body = col("body")
    parsed = col("typed")
    results = col("results")
    # Well-formed pages need one typed parse. The body is only reparsed if that parse fails.
    is_readable = when(
        parsed.isNull(), extract_text_fields(body, "results").isNotNull()
    ).otherwise(True)
    elements = when(parsed.isNotNull(), parsed["results"]).when(
        col("readable"), _parse_each_element(body, fields)
    )
    status = (
        when(~col("readable"), STATUS_UNREADABLE)
        .when(results.isNull(), STATUS_NO_RESULTS)
        .when(array_size(results) == 0, STATUS_EMPTY)
        .otherwise(STATUS_OK)
    )
    return (
        pages.withColumn(
            "typed", parse_object(body, {"results": f"array<struct<{ddl(fields)}>>"})
        )
        .withColumn("readable", is_readable)
        .withColumn("results", elements)
        .select(*pages.columns, status.alias("status"), "results")
    )


def filter_documents(results: Column) -> Column:
    """Filter a parsed `results` array to elements with a non-null `id`."""
    return F.filter(results, lambda element: element["id"].isNotNull())


def scan_documents(pages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return one row per document with the page columns, its `pos` and the `doc` struct."""
    return (
        parse_pages(pages, fields)
        .select(*PAGE_COLUMNS, _explode_with_position(col("results"), "doc"))
        .filter(col("doc.id").isNotNull())
    )


def scan_elements(
    pages: DataFrame,
    fields: Mapping[str, str],
    predicate: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Explode pages like `scan_documents`, adding `raw_json` and retaining invalid records.

    Invalid elements and pages without a results array also get a row, the latter with a null `pos`
    and their body in `raw_json`. `rejection` holds the reason and is null for valid documents.

    Extracting `raw_json` requires a second parse of the body. If `predicate` is given, pages with
    no matching documents and no rejected elements skip that parse and have a null `raw_json`.
    """
    is_malformed = col("status").isin(STATUS_UNREADABLE, STATUS_NO_RESULTS)
    needs_raw_json = col("status") == STATUS_OK
    if predicate:
        needs_raw_json &= exists(
            "results", lambda doc: doc["id"].isNull() | predicate(doc)
        )
    raw_results = when(needs_raw_json, _extract_raw_results(col("body")))
    elements = arrays_zip(col("results").alias("doc"), raw_results.alias("text"))
    reason = when(is_malformed, col("status")).when(
        col("element.doc.id").isNull(), REASON_NO_ID
    )
    return (
        parse_pages(pages, fields)
        .withColumns({"elements": elements, "body": when(is_malformed, col("body"))})
        .select(
            *PAGE_COLUMNS,
            "status",
            "body",
            _explode_with_position(col("elements"), "element"),
        )
        .select(
            *PAGE_COLUMNS,
            "pos",
            "element.doc",
            coalesce("element.text", "body").alias("raw_json"),
            when(is_malformed | col("pos").isNotNull(), reason).alias("rejection"),
        )
        .filter(col("pos").isNotNull() | col("rejection").isNotNull())
    )


def accepted(elements: DataFrame) -> DataFrame:
    """Return the valid documents from the output of `scan_elements`."""
    return elements.filter(col("rejection").isNull()).drop("rejection")


def rejected(elements: DataFrame) -> DataFrame:
    """Return rejected elements as quarantine rows, deduplicated across page redeliveries."""
    return (
        elements.filter(col("rejection").isNotNull())
        .select(
            "page_id",
            "pos",
            col("rejection").alias("reason"),
            col("raw_json").alias("content"),
        )
        .distinct()
    )


def _explode_with_position(array: Column, name: str) -> Column:
    # For an inner explode, Spark adds a "not empty" filter that would parse each body again.
    return posexplode_outer(array).alias("pos", name)


def _extract_raw_results(body: Column) -> Column:
    return from_json(body, "results array<string>")["results"]


def _parse_each_element(body: Column, fields: Mapping[str, str]) -> Column:
    """Parse elements individually so a scalar or wrongly typed ID invalidates only that element."""
    variants = try_variant_get(try_parse_json(body), "$.results", "array<variant>")

    def parse_element(raw_json: Column, variant: Column) -> Column:
        # A string containing a serialized object has the same raw text as the object itself.
        is_string = schema_of_variant(variant).eqNullSafe("STRING")
        return when(~is_string, from_json(raw_json, ddl(fields)))

    return zip_with(
        _extract_raw_results(body), coalesce(variants, F.array()), parse_element
    )
