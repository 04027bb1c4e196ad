"""Declared schemas for every input and stored table.

Declaring schemas (instead of inferring them) keeps empty inputs and streams typed,
lets Parquet prune nested columns, and keeps status ids above 2^53 as exact BIGINTs.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.ArrayType(T.DoubleType())

RAW_STATUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweeted", T.BooleanType()),
    T.StructField("truncated", T.BooleanType()),
    T.StructField("text", T.StringType()),
    T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("coordinates", T.StructType([T.StructField("coordinates", POINT)])),
    T.StructField("place", T.StructType([
        T.StructField("full_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("bounding_box", T.StructType([
            T.StructField("coordinates", T.ArrayType(T.ArrayType(POINT))),
        ])),
    ])),
])

POST = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("tweet_date", T.StringType()),
    T.StructField("tweet_text", T.StringType()),
    T.StructField("tweet_user_name", T.StringType()),
    T.StructField("tweet_location", POINT),
])

POST_COLUMNS = [f.name for f in POST.fields]

POST_ARCHIVE = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("tweets", T.ArrayType(POST)),
])

ENVELOPE = T.StructType([T.StructField("tweets", T.ArrayType(POST))])

STATUS_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# The fields of one JSON status line, as the line stream carries them.
STATUS_JSON = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweeted", T.BooleanType()),
    T.StructField("truncated", T.BooleanType()),
    T.StructField("text", T.StringType()),
    T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ])),
])

PARSED_STATUS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweeted", T.BooleanType()),
    T.StructField("truncated", T.BooleanType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
])

GEO_BOXES = T.StructType([
    T.StructField("box_id", T.LongType()),
    T.StructField("box_name", T.StringType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("south", T.DoubleType()),
    T.StructField("east", T.DoubleType()),
    T.StructField("north", T.DoubleType()),
])

REGION_CENTRES = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

WATCH_TERMS = T.StructType([
    T.StructField("term_id", T.LongType()),
    T.StructField("set_name", T.StringType()),
    T.StructField("term", T.StringType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word_id", T.LongType()),
    T.StructField("word", T.StringType()),
    T.StructField("origin", T.StringType()),
])

TABLES = {
    "raw_statuses": RAW_STATUS,
    "status_lines": STATUS_LINE,
    "post_archive": POST_ARCHIVE,
    "geo_boxes": GEO_BOXES,
    "region_centres": REGION_CENTRES,
    "watch_terms": WATCH_TERMS,
    "stop_words": STOP_WORDS,
}
