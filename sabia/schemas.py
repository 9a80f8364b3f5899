"""Declared schemas of the feed objects and of the records the jobs emit."""

from __future__ import annotations

from pyspark.sql import types as T

HASHTAG = T.StructType([T.StructField("text", T.StringType())])

MENTION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
])

ENTITIES = T.StructType([
    T.StructField("hashtags", T.ArrayType(HASHTAG)),
    T.StructField("user_mentions", T.ArrayType(MENTION)),
])

GEO = T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))])

# The author object as the feed delivers it.
USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("friends_count", T.LongType()),
    T.StructField("listed_count", T.LongType()),
    T.StructField("favourites_count", T.LongType()),
    T.StructField("statuses_count", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("utc_offset", T.IntegerType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("profile_image_url", T.StringType()),
])

# A post as parsed from one feed line.
STATUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("timestamp_ms", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("geo", GEO),
    T.StructField("user", USER),
    T.StructField("entities", ENTITIES),
])

# The landed statuses table: a post plus its arrival time.
STATUS_ROW = T.StructType(STATUS.fields + [T.StructField("received_at", T.TimestampType())])

# The first nine author fields stay nested in split-user outputs; the other
# eight become top-level ``user_*`` columns.
USER_KEPT = [f.name for f in USER.fields[:9]]
USER_SPLIT = [f.name for f in USER.fields[9:]]

RAW_MESSAGE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Control notices of the feed, each a single top-level key of the line.
NOTICE = T.StructType([
    T.StructField("delete", T.StructType([
        T.StructField("status", T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("id_str", T.StringType()),
            T.StructField("user_id", T.LongType()),
        ])),
        T.StructField("timestamp_ms", T.StringType()),
    ])),
    T.StructField("limit", T.StructType([
        T.StructField("track", T.LongType()),
        T.StructField("timestamp_ms", T.StringType()),
    ])),
    T.StructField("scrub_geo", T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("up_to_status_id", T.LongType()),
    ])),
    T.StructField("warning", T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("percent_full", T.LongType()),
    ])),
    T.StructField("disconnect", T.StructType([
        T.StructField("code", T.LongType()),
        T.StructField("stream_name", T.StringType()),
        T.StructField("reason", T.StringType()),
    ])),
])

# Flat publisher record, in wire order. True marks a nullable union field.
FLAT_FIELDS = [
    ("id", "long", False),
    ("created_at", "string", False),
    ("source", "string", False),
    ("coordenada_latitude", "double", False),
    ("coordenada_longitude", "double", False),
    ("text", "string", False),
    ("user_id", "long", False),
    ("user_name", "string", False),
    ("user_location", "string", True),
    ("user_url", "string", True),
    ("user_description", "string", True),
    ("user_followers_count", "int", False),
    ("user_friends_count", "int", False),
    ("user_listed_count", "int", False),
    ("user_favourites_count", "int", False),
    ("user_statuses_count", "int", False),
    ("user_created_at", "string", False),
    ("user_utc_offset", "int", False),
    ("user_time_zone", "string", True),
    ("user_lang", "string", False),
    ("user_profile_image_url_https", "string", False),
    ("user_screen_name", "string", False),
]

_AVRO_TYPES = {"long": "long", "int": "int", "double": "double", "string": "string"}


def flat_avro_schema_json() -> str:
    """The flat record as an Avro schema (unions list string before null)."""
    import json

    fields = []
    for name, kind, nullable in FLAT_FIELDS:
        avro_type = ["string", "null"] if nullable else _AVRO_TYPES[kind]
        fields.append({"name": name, "type": avro_type})
    return json.dumps({"type": "record", "name": "tweet", "fields": fields})


def summary_avro_schema_json() -> str:
    """The nested summary record as an Avro schema (unions list null first)."""
    import json

    def nullable(t):
        return ["null", t]

    user = {"type": "record", "name": "User", "fields": [
        {"name": "id", "type": "long"},
        {"name": "id_str", "type": "string"},
        {"name": "name", "type": "string"},
        {"name": "screen_name", "type": "string"},
        {"name": "location", "type": nullable("string")},
        {"name": "url", "type": nullable("string")},
        {"name": "description", "type": nullable("string")},
        {"name": "followers_count", "type": "long"},
        {"name": "friends_count", "type": "long"},
    ]}
    entities = {"type": "record", "name": "Entities", "fields": [
        {"name": "hashtags", "type": {"type": "array", "items": {
            "type": "record", "name": "Hashtag",
            "fields": [{"name": "text", "type": "string"}]}}},
        {"name": "user_mentions", "type": {"type": "array", "items": {
            "type": "record", "name": "UserMention", "fields": [
                {"name": "id", "type": "long"},
                {"name": "id_str", "type": "string"},
                {"name": "screen_name", "type": "string"},
                {"name": "name", "type": "string"}]}}},
    ]}
    return json.dumps({"type": "record", "name": "tweetsummary", "fields": [
        {"name": "id", "type": "long"},
        {"name": "id_str", "type": "string"},
        {"name": "created_at", "type": "string"},
        {"name": "timestamp_ms", "type": "string"},
        {"name": "lang", "type": "string"},
        {"name": "text", "type": "string"},
        {"name": "user", "type": user},
        {"name": "entities", "type": entities},
    ]})


# Lookup tables and side inputs.
POLARITY_LEXICON = T.StructType([
    T.StructField("palavra", T.StringType()),
    T.StructField("negativo", T.IntegerType()),
    T.StructField("positivo", T.IntegerType()),
])
AFFECT_LEXICON = T.StructType([
    T.StructField("palavra", T.StringType()),
    T.StructField("valencia_media", T.DoubleType()),
    T.StructField("alerta_media", T.DoubleType()),
])
STOPWORD_LINES = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("word", T.StringType()),
])
WATCHLIST_LINES = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
FOLLOWED_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
])

TABLE_SCHEMAS = {
    "statuses": STATUS_ROW,
    "raw_messages": RAW_MESSAGE,
    "polarity_lexicon": POLARITY_LEXICON,
    "affect_lexicon": AFFECT_LEXICON,
    "stopwords": STOPWORD_LINES,
    "watchlist": WATCHLIST_LINES,
    "followed_users": FOLLOWED_USERS,
}
