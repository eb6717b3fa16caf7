"""Reading and writing JSON payloads with built-in column expressions.

Payloads are parsed with ``from_json`` so that parsing stays inside the JVM.
Fields that are missing, mistyped or overflowing come back null while their
siblings survive.  Text fields are parsed as variants, which remember whether
the payload held a string, a number or a list: only strings count as text.
Producers that serialise data frames write a missing cell as a bare ``NaN``
token, which is a number to the parser and so reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storyfeed.schemas import NEWS_FIELDS, NEWS_PAYLOAD_DDL, NEWS_RAW_DDL, POST_PAYLOAD_DDL, USER_DDL

# How a bare NaN token reads in a field that takes any value as text.
BARE_NAN_TEXT = '"NaN"'
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Characters a blank payload or line may consist of (JSON whitespace plus
# form feed and vertical tab).
BLANK_CHARACTERS = " \t\r\n\f\u000b"
# The variant kinds of JSON integers; those beyond 64 bits are decimals.
INTEGER_KINDS = r"^(BIGINT|DECIMAL\([0-9]+,0\))$"
CORRUPT = "_corrupt_record"
_CORRUPT_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT}


def payload_text(value: Column | str) -> Column:
    """Decode a binary message value as UTF-8 text; null stays null."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def string_value(v: Column) -> Column:
    """The text of a variant that holds a JSON string; null for any other value."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def integer_digits(v: Column) -> Column:
    """The digits of a variant that holds an integer of any size; null for any other value."""
    return F.when(F.schema_of_variant(v).rlike(INTEGER_KINDS), F.try_variant_get(v, "$", "string"))


def clean_number(c: Column) -> Column:
    """Null for a number field that held NaN or an infinity."""
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)


def iso_day(text: Column) -> Column:
    """A date written exactly as yyyy-MM-dd and valid on the calendar, else null."""
    return F.when(text.rlike(ISO_DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def is_iso_day(text: Column) -> Column:
    """True for text that is a valid yyyy-MM-dd date."""
    return F.coalesce(iso_day(text).isNotNull(), F.lit(False))


def is_json(text: Column) -> Column:
    """Whether text is exactly one JSON value (a bare NaN counts as one).

    The JSON reader stops after the first value and ignores what follows.
    Placed in a list, a second value shows as another element; placed in an
    object, text that closes the list early shows as corrupt.
    """
    in_list = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return F.coalesce((F.size(in_list) == 1) & _fits_in_object(text), F.lit(False))


def _fits_in_object(text: Column) -> Column:
    in_object = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"v string, {CORRUPT} string", _CORRUPT_OPTIONS)
    return in_object[CORRUPT].isNull()


def object_fields(text: Column, fields: str) -> Column:
    """The named fields of text that is exactly one JSON object; null for any other text.

    The fields are read from the text placed in a list, which fails for text
    that closes an enclosing object early; more than one value fails in an
    object.  So two parses both check the text and read it.
    """
    in_list = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{fields}>>")
    return F.when(_fits_in_object(text), F.get(in_list, F.lit(0)))


def json_kind(text: Column) -> Column:
    """Classify JSON text: 'null', 'empty', 'object', 'not_object' or 'malformed'.

    'null' is an absent value and 'empty' an empty or all-blank one.  An
    object is text the JSON reader accepts as one object (a bare NaN value is
    accepted).  Valid JSON of another kind (null, a list, a number, a string)
    is 'not_object'; anything else, such as a cut-off line, is 'malformed'.
    """
    trimmed = F.trim(text, F.lit(BLANK_CHARACTERS))
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(trimmed == "", F.lit("empty"))
        .when(~is_json(text), F.lit("malformed"))
        .when(trimmed.startswith("{"), F.lit("object"))
        .otherwise(F.lit("not_object"))
    )


def news_json(text: Column) -> Column:
    """An article payload parsed as a struct of raw fields (see ``news_fields``)."""
    return object_fields(text, NEWS_PAYLOAD_DDL)


def news_fields(j: Column) -> list[Column]:
    """The nine article fields of a parsed payload, cleaned and typed.

    ``id`` counts only when written as an integer within 32 bits, ``date``
    only as yyyy-MM-dd, ``year`` and ``month`` only as numbers and the others
    only as strings; a bare NaN is null.
    """
    return [
        j["id"].alias("id"),
        string_value(j["title"]).alias("title"),
        string_value(j["publication"]).alias("publication"),
        string_value(j["author"]).alias("author"),
        iso_day(string_value(j["date"])).alias("date"),
        clean_number(j["year"]).alias("year"),
        clean_number(j["month"]).alias("month"),
        string_value(j["url"]).alias("url"),
        string_value(j["content"]).alias("content"),
    ]


def news_raw_json(text: Column) -> Column:
    """Every article field as its JSON text, to tell absent fields from bad ones."""
    return F.from_json(text, NEWS_RAW_DDL)


def news_field_problems(raw: Column, typed: Column) -> tuple[Column, Column]:
    """Arrays naming the article fields that are missing and those that are invalid.

    ``raw`` is the payload parsed by ``news_raw_json`` and ``typed`` by
    ``news_json``.  A field is missing when absent, null or NaN; it is
    invalid when present but unreadable as its type (an id with a fraction,
    a date that is not yyyy-MM-dd, a year or month that is not a number, a
    title that is not a string).
    """
    cleaned = dict(zip(NEWS_FIELDS, news_fields(typed)))
    missing, invalid = [], []
    for name in NEWS_FIELDS:
        value = raw[name]
        absent = value.isNull() | (value == F.lit(BARE_NAN_TEXT))
        missing.append(F.when(absent, F.lit(name)))
        invalid.append(F.when(~absent & cleaned[name].isNull(), F.lit(name)))
    return F.array_compact(F.array(*missing)), F.array_compact(F.array(*invalid))


def post_json(text: Column) -> Column:
    """A post payload parsed as a struct; ``entities`` and ``user`` stay JSON text."""
    return object_fields(text, POST_PAYLOAD_DDL)


def post_fields(j: Column) -> list[Column]:
    """The top-level post fields of a parsed payload; the like counter from either spelling."""
    return [
        j["id"].alias("id"),
        string_value(j["created_at"]).alias("created_at"),
        string_value(j["text"]).alias("text"),
        j["entities"].alias("entities"),
        F.coalesce(j["favourite_count"], j["favorite_count"]).alias("favourite_count"),
        j["retweet_count"].alias("retweet_count"),
        j["user"].alias("user"),
    ]


def user_json(text: Column) -> Column:
    """The author object of a post parsed as a struct."""
    return F.from_json(text, USER_DDL)


def user_fields(u: Column) -> list[Column]:
    """The five author fields of a parsed author struct."""
    return [
        integer_digits(u["id"]).alias("user_id"),
        string_value(u["name"]).alias("name"),
        F.coalesce(u["friend_count"], u["friends_count"]).alias("friend_count"),
        u["verified"].alias("verified"),
        u["followers_count"].alias("followers_count"),
    ]


def encode_json(*cols: Column | str) -> Column:
    """One JSON object per row keyed by column name; nulls written as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
