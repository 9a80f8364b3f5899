"""Raw feed lines: kinds, typed posts, control notices and quarantine.

Each line is examined once with built-in JSON functions: the top-level keys
(``json_object_keys``) decide the kind, and posts and notices are parsed with
declared schemas (``from_json``), never inferred ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sabia.operators.projections import split_user
from sabia.schemas import NOTICE, STATUS

NOTICE_KINDS = ["delete", "limit", "scrub_geo", "warning", "disconnect"]
KINDS = ["status", *NOTICE_KINDS, "unknown", "corrupt"]

_MARK = "end of line"


def message_kind(value: Column) -> Column:
    """Kind of one feed line.

    'corrupt' when the line is not valid JSON (empty included); 'status' for
    an object with a top-level ``created_at``; else the first notice key
    present; else 'unknown' (other objects, arrays and scalars).
    """
    keys = F.json_object_keys(value)
    # Spark's JSON functions stop after the first value. In an array whose next
    # and last element is a mark, the line must be one whole value.
    elements = F.variant_get(F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_MARK}"]'))),
                             "$", "array<string>")
    whole = (F.size(elements) == 2) & (F.get(elements, F.lit(1)) == _MARK)
    kind = F.when(~F.coalesce(whole, F.lit(False)), F.lit("corrupt")) \
        .when(F.coalesce(F.array_contains(keys, "created_at"), F.lit(False)), F.lit("status"))
    for name in NOTICE_KINDS:
        kind = kind.when(F.coalesce(F.array_contains(keys, name), F.lit(False)), F.lit(name))
    return kind.otherwise(F.lit("unknown"))


def _kind_of(lines: DataFrame) -> Column:
    """The kind column of lines that were classified before, else the kind worked out anew."""
    return F.col("kind") if "kind" in lines.columns else message_kind(F.col("value"))


def classify_messages(raw: DataFrame) -> DataFrame:
    """``seq, received_at, kind`` for every line."""
    return raw.select("seq", "received_at", message_kind(F.col("value")).alias("kind"))


# Keys of string-typed post fields, at any nesting level.
_STRING_KEYS = ("id_str", "created_at", "timestamp_ms", "lang", "text", "source", "name",
                "screen_name", "location", "url", "description", "time_zone",
                "profile_image_url")
# A string-typed key followed by a value that is neither a string nor null.
_NON_STRING_VALUE = r'"(?:' + "|".join(_STRING_KEYS) + r')"\s*:\s*(?!null\b)[^"\s]'


def _is_json_string(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant")) == F.lit("STRING")


def _strict_strings(post: Column, value: Column) -> Column:
    """The parsed post with string fields nulled where the JSON value is not a string.

    Spark's JSON reader turns any value into text for a string field. Lines
    are first screened with one regex; only lines where a string-typed key
    holds another kind of value have their fields' JSON types checked.
    """
    from sabia.schemas import ENTITIES, USER

    v = F.try_parse_json(value)

    def checked(col: Column, path: str, data_type) -> Column:
        if data_type.simpleString() == "string":
            return F.when(_is_json_string(v, path), col)
        return col

    user = post["user"]
    user_fixed = F.when(user.isNull(), F.lit(None)).otherwise(F.struct(*[
        checked(user[f.name], f"$.user.{f.name}", f.dataType).alias(f.name)
        for f in USER.fields]))
    tags_v = F.variant_get(v, "$.entities.hashtags", "array<variant>")
    mentions_v = F.variant_get(v, "$.entities.user_mentions", "array<variant>")
    mention_fields = ENTITIES["user_mentions"].dataType.elementType.fields

    def tag(h: Column, i: Column) -> Column:
        item = F.get(tags_v, i)
        return F.when(h.isNull(), F.lit(None)).otherwise(F.struct(
            F.when(_is_json_string(item, "$.text"), h["text"]).alias("text")))

    def mention(m: Column, i: Column) -> Column:
        item = F.get(mentions_v, i)
        return F.when(m.isNull(), F.lit(None)).otherwise(F.struct(*[
            (F.when(_is_json_string(item, f"$.{f.name}"), m[f.name])
             if f.dataType.simpleString() == "string" else m[f.name]).alias(f.name)
            for f in mention_fields]))

    entities = post["entities"]
    entities_fixed = F.when(entities.isNull(), F.lit(None)).otherwise(F.struct(
        F.transform(entities["hashtags"], tag).alias("hashtags"),
        F.transform(entities["user_mentions"], mention).alias("user_mentions")))
    fixed = F.struct(*[
        (user_fixed if f.name == "user" else entities_fixed if f.name == "entities"
         else checked(post[f.name], f"$.{f.name}", f.dataType)).alias(f.name)
        for f in STATUS.fields])
    return F.when(F.coalesce(value.rlike(_NON_STRING_VALUE), F.lit(False)), fixed).otherwise(post)


def parsed_status(value: Column) -> Column:
    """The post object of a line, parsed with the declared post schema.

    Absent and JSON-null fields are null, and so is a field whose JSON value
    has another type than the schema's (a number for an id given as text, a
    number or object where text is expected).
    """
    return _strict_strings(F.from_json(value, STATUS), value)


def with_parsed_status(df: DataFrame, keep: list[str], name: str = "_p") -> DataFrame:
    """``keep`` columns plus the parsed post of ``value`` as ``name``, each step run once."""
    first = keep if "value" in keep else [*keep, "value"]
    raw = evaluate_once(df, first, _json=F.from_json(F.col("value"), STATUS))
    return evaluate_once(raw, keep, **{name: _strict_strings(F.col("_json"), F.col("value"))})


def status_columns(post: Column) -> list[Column]:
    """Post fields in the statuses layout (full author object)."""
    return [
        *[post[c].alias(c) for c in ("id", "id_str", "created_at", "timestamp_ms", "lang",
                                     "text", "source")],
        F.when(post["geo"].isNull(), F.lit(None))
        .otherwise(F.struct(post["geo"]["coordinates"].alias("coordinates"))).alias("geo"),
        post["user"].alias("user"),
        post["entities"].alias("entities"),
    ]


def evaluate_once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Add columns computed exactly once per row, however often they are read later.

    Catalyst merges adjacent projections, which would copy an expression
    such as a JSON parse into every field read from its result. Passing the
    values through a generator (``inline`` of a one-element array) keeps
    them as computed columns.
    """
    packed = F.array(F.struct(*[e.alias(name) for name, e in exprs.items()]))
    return df.select(*keep, F.inline(packed))


def parse_posts(raw: DataFrame, keep_value: bool = False) -> DataFrame:
    """Typed posts from the lines that are posts: ``seq, received_at``, the post
    fields with the full author object, and the raw line when asked."""
    extra = ["value"] if keep_value else []
    posts = raw.where(_kind_of(raw) == "status")
    if keep_value:
        posts = posts.withColumn("_line", F.col("value"))
    parsed = with_parsed_status(posts, ["seq", "received_at", *(["_line"] if keep_value else [])])
    lines = [F.col("_line").alias("value")] if keep_value else []
    return parsed.select("seq", "received_at", *status_columns(F.col("_p")), *lines)


def parse_statuses(raw: DataFrame) -> DataFrame:
    """Typed posts in the statuses layout, author split: ``seq, received_at`` first."""
    return split_user(parse_posts(raw), lead=["seq", "received_at"])


def _integer_text(c: Column) -> Column:
    return F.when(F.coalesce(c.rlike(r"^-?[0-9]{1,18}$"), F.lit(False)), c.cast("long"))


def control_notices(raw: DataFrame) -> DataFrame:
    """The fields of every control notice; columns that do not apply are null."""
    kinds = raw.select("seq", "received_at", "value",
                       _kind_of(raw).alias("kind")) \
        .where(F.col("kind").isin(NOTICE_KINDS))
    rows = evaluate_once(kinds, ["seq", "received_at", "kind", "value"],
                         n=F.from_json(F.col("value"), NOTICE))
    # text fields are kept only when the JSON value is text (checked on the few
    # warning and disconnect lines only)
    v = F.try_parse_json(F.col("value"))
    k = F.col("kind")
    d, lim, sg = F.col("n.delete"), F.col("n.limit"), F.col("n.scrub_geo")
    w, dc = F.col("n.warning"), F.col("n.disconnect")
    return rows.select(
        "seq", "received_at", "kind",
        F.when(k == "delete", d["status"]["id"]).alias("status_id"),
        F.when(k == "delete", d["status"]["user_id"])
        .when(k == "scrub_geo", sg["user_id"]).alias("user_id"),
        F.when(k == "scrub_geo", sg["up_to_status_id"]).alias("up_to_status_id"),
        F.when(k == "limit", lim["track"]).alias("track"),
        F.when(k == "delete", _integer_text(d["timestamp_ms"]))
        .when(k == "limit", _integer_text(lim["timestamp_ms"])).alias("timestamp_ms"),
        F.when((k == "warning") & _is_json_string(v, "$.warning.code"), w["code"])
        .when(k == "disconnect", dc["code"].cast("string")).alias("code"),
        F.when((k == "warning") & _is_json_string(v, "$.warning.message"), w["message"])
        .when((k == "disconnect") & _is_json_string(v, "$.disconnect.reason"), dc["reason"])
        .alias("message"),
    )


def deleted_ids(notices: DataFrame) -> DataFrame:
    """``id`` of every post that a delete notice names."""
    return notices.where((F.col("kind") == "delete") & F.col("status_id").isNotNull()) \
        .select(F.col("status_id").alias("id")).distinct()


def scrub_bounds(notices: DataFrame) -> DataFrame:
    """``user_id, up_to``: up to which post an account's coordinates are withdrawn."""
    return notices.where((F.col("kind") == "scrub_geo") & F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(F.max("up_to_status_id").alias("up_to"))


def quarantine_unparsed(raw: DataFrame) -> DataFrame:
    """Lines that are not JSON, verbatim, with their length in code points."""
    return raw.where(message_kind(F.col("value")) == "corrupt").select(
        "seq", "received_at", "value", F.char_length("value").cast("int").alias("chars"))


def notice_volume_hourly(raw: DataFrame) -> DataFrame:
    """Lines per arrival hour and kind, with the largest limit count of the hour."""
    n = F.from_json(F.col("value"), NOTICE)
    rows = raw.select(F.date_trunc("hour", "received_at").alias("hour_start"),
                      message_kind(F.col("value")).alias("kind"),
                      n["limit"]["track"].alias("_track"))
    return rows.groupBy("hour_start", "kind").agg(
        F.count("*").alias("messages"),
        F.max(F.when(F.col("kind") == "limit", F.col("_track"))).alias("max_track"))
