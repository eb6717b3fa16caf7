"""Schemas and column lists shared by the whole package."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Fields of an article record, in the order the article CSV files hold them.
NEWS_FIELDS = ("id", "title", "publication", "author", "date", "year", "month", "url", "content")

# Article payload as read from JSON.  Text fields are read as variants, which
# tell strings from other values.  `date` is checked strictly afterwards,
# because the JSON reader also accepts forms such as 2017-1-2.
NEWS_PAYLOAD_DDL = (
    "id int, title variant, publication variant, author variant, date variant, "
    "year float, month float, url variant, content variant"
)

# The same fields, all read as their JSON text, to tell absent fields from
# fields that fail their type.
NEWS_RAW_DDL = ", ".join(f"{name} string" for name in NEWS_FIELDS)

# Post payload: the nested `entities` and `user` objects are kept as JSON text.
# Both spellings of the like counter occur in archives.
POST_PAYLOAD_DDL = (
    "id bigint, created_at variant, text variant, entities string, "
    "favourite_count int, favorite_count int, retweet_count int, user string"
)

# Author object inside a post.  `id` is a variant so that integers of any size
# keep every digit.  Both spellings of the friend counter occur.
USER_DDL = (
    "id variant, name variant, friend_count int, friends_count int, "
    "verified boolean, followers_count int"
)

# Post payload with the author object parsed in the same pass.
POST_WITH_USER_DDL = (
    "id bigint, created_at variant, text variant, "
    "favourite_count int, favorite_count int, retweet_count int, "
    "user struct<id:variant, name:variant, friend_count:int, friends_count:int, "
    "verified:boolean, followers_count:int>, "
    "entities struct<hashtags:array<struct<text:string>>>"
)

# Columns of one stored item.
ITEM_COLUMNS = ("keyword", "topic", "id", "date", "title", "publication", "author", "content")

# Columns a feed shows.  `name` and `text` were renamed before storage, so a
# feed always shows them empty.
FEED_COLUMNS = ("topic", "keyword", "date", "publication", "title", "content", "author", "name", "text", "id")

ITEM_TYPES = {
    "keyword": StringType(),
    "topic": StringType(),
    "id": LongType(),
    "date": StringType(),
    "title": StringType(),
    "publication": StringType(),
    "author": StringType(),
    "content": StringType(),
    "name": StringType(),
    "text": StringType(),
}

# Message log record, as a broker source delivers it.
HEADER_TYPE = ArrayType(StructType([StructField("key", StringType()), StructField("value", BinaryType())]))
MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("headers", HEADER_TYPE),
    ]
)

# Item store row as written: item columns plus the source position that
# decides which version of a key is current.
STORE_SCHEMA = StructType(
    [StructField(c, ITEM_TYPES[c]) for c in ITEM_COLUMNS]
    + [
        StructField("lang", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("batch_id", LongType()),
    ]
)
