"""JSON parsing with strict syntax validation and lenient field casting.

Malformed documents parse to null. A field that does not match the declared schema becomes null without
affecting other fields. Vendors quote numbers inconsistently, so schemas declare numeric fields as strings
and the ``to_*`` functions cast them. String fields are declared as variants and read with :func:`to_text`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    floor,
    lit,
    regexp_extract,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from marketframe.functions.numeric import finite_or_null
from marketframe.schemas import PRICE

_END_SENTINEL = "end of the enclosed document"
_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def configure_json_parsing(df: DataFrame) -> DataFrame:
    """Allow duplicate JSON keys in the Spark session and return ``df`` unchanged. Every reader calls this first.

    JSON permits duplicate keys, but by default Spark rejects the whole document. With this set, the last value is used.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _parse_if_well_formed(text: Column, extract: Callable[[Column], Column]) -> Column:
    """Apply ``extract`` to a variant array whose first element is the parsed document; null if malformed.

    Spark's parsers stop after the first value and ignore trailing content. Wrapping the text in an array that ends
    with a sentinel makes trailing content detectable.
    """

    def extract_if_valid(parsed: Column) -> Column:
        return when(
            try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL, extract(parsed)
        )

    return evaluate_once(
        try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))),
        extract_if_valid,
    )


def read_json(text: Column, schema: str) -> Column:
    """Parse JSON as ``schema``; null if malformed or of the wrong type, such as an object instead of an array."""
    return _parse_if_well_formed(
        text, lambda parsed: try_variant_get(parsed, "$[0]", schema)
    )


def array_length(text: Column) -> Column:
    """Return the length of a well-formed JSON array, or null for any other input."""
    return array_size(read_json(text, "array<boolean>"))


def document_type(text: Column) -> Column:
    """Classify valid JSON as ``array``, ``object`` or ``scalar``, and other strings as ``text``. Preserves nulls."""
    first_char = regexp_extract(text, r"^\s*(.)", 1)
    json_type = (
        when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .otherwise("scalar")
    )
    return when(
        text.isNotNull(),
        coalesce(_parse_if_well_formed(text, lambda _: json_type), lit("text")),
    )


def is_array(value: Column) -> Column:
    """Check whether a variant is a JSON array."""
    return try_variant_get(value, "$", "array<boolean>").isNotNull()


def get_field_as_string(record: Column, name: str) -> Column:
    """Extract a variant field as a string; null if the field is missing or null, or the variant is not an object."""
    return try_variant_get(record, f"$.{name}", "string")


def to_text(value: Column) -> Column:
    """Cast a variant string, number or boolean to a string. Returns null for objects and arrays."""

    def scalar_or_null(text: Column) -> Column:
        may_be_nested = text.startswith("{") | text.startswith("[")
        return when(~may_be_nested | (schema_of_variant(value) == "STRING"), text)

    return evaluate_once(value.try_cast("string"), scalar_or_null)


def to_double(text: Column) -> Column:
    """Cast a numeric string to a finite double, or null if invalid."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def to_price(text: Column) -> Column:
    """Cast a numeric string to an exact decimal price, or null if invalid."""
    return text.try_cast(PRICE)


def to_whole(text: Column) -> Column:
    """Cast a string such as ``300``, ``300.0`` or ``3e2`` to bigint; null if fractional or non-numeric."""
    decimal = text.try_cast("decimal(38,18)")
    return coalesce(
        text.try_cast("bigint"),
        when(decimal == floor(decimal), decimal.try_cast("bigint")),
    )
