"""Avro binary encoding of the publisher's records as Column expressions.

Spark's own ``to_avro`` needs the separate spark-avro package; these
expressions produce the same bytes for the two fixed record schemas with
built-in functions only, so encoding runs in the JVM next to the scan:

* int and long: zig-zag, then base-128 varint, low groups first;
* double: IEEE-754 bits (``Double.doubleToLongBits``), little-endian;
* string: varint byte length, then the UTF-8 bytes;
* union: varint branch index, then the value;
* array: one block (varint item count, the items) then a zero count.

Fixed-size parts (varints, doubles, union branches) are built as short hex
text and decoded; strings go in as their UTF-8 bytes; the record is one
binary ``concat``. The expressions are written as SQL text and handed to
Spark in one ``expr`` call per record, which keeps building them cheap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sabia.schemas import FLAT_FIELDS

_MAX_VARINT_BYTES = 10
_INT_VARINT_BYTES = 5


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def varint_hex_sql(e: str, max_bytes: int = _MAX_VARINT_BYTES) -> str:
    """SQL for the zig-zag varint of a long as hex text.

    ``max_bytes`` bounds the groups generated: 10 covers any long, 5 any int
    (string lengths, counts, array sizes), which keeps the generated code small.
    """
    v = f"CAST({e} AS BIGINT)"
    zz = f"(shiftleft({v}, 1) ^ shiftright({v}, 63))"
    parts = []
    for i in range(max_bytes):
        group = f"shiftrightunsigned({zz}, {7 * i})"
        if 7 * (i + 1) < 64:  # shift counts wrap at 64, so the last group has no successor
            flag = f"CASE WHEN shiftrightunsigned({zz}, {7 * (i + 1)}) != 0 THEN 128 ELSE 0 END"
        else:
            flag = "0"
        byte_hex = f"lpad(hex(({group} & 127) | {flag}), 2, '0')"
        parts.append(byte_hex if i == 0 else f"CASE WHEN {group} != 0 THEN {byte_hex} ELSE '' END")
    return f"concat({', '.join(parts)})"


def _varint_bytes_sql(e: str, max_bytes: int = _MAX_VARINT_BYTES) -> str:
    return f"unhex({varint_hex_sql(e, max_bytes)})"


def _string_bytes_sql(e: str) -> str:
    return (f"concat({_varint_bytes_sql(f'octet_length({e})', _INT_VARINT_BYTES)}, "
            f"encode({e}, 'UTF-8'))")


def double_hex_sql(e: str) -> str:
    """SQL for an eight-byte little-endian IEEE-754 double as hex text."""
    bits = f"CAST(reflect('java.lang.Double', 'doubleToLongBits', CAST({e} AS DOUBLE)) AS BIGINT)"
    big_endian = f"lpad(hex({bits}), 16, '0')"
    return f"concat({', '.join(f'substring({big_endian}, {15 - 2 * i}, 2)' for i in range(8))})"


def nullable_string_bytes_sql(e: str, null_first: bool) -> str:
    """SQL for a union of string and null: branch index then the string."""
    string_branch, null_branch = ("02", "00") if null_first else ("00", "02")
    return (f"CASE WHEN {e} IS NULL THEN unhex('{null_branch}') "
            f"ELSE concat(unhex('{string_branch}'), {_string_bytes_sql(e)}) END")


def _array_bytes_sql(e: str, item_sql) -> str:
    items = f"aggregate({e}, unhex(''), (acc, x) -> concat(acc, {item_sql('x')}))"
    return (f"CASE WHEN size({e}) > 0 THEN concat("
            f"{_varint_bytes_sql(f'size({e})', _INT_VARINT_BYTES)}, {items}, unhex('00')) "
            f"ELSE unhex('00') END")


def varint_hex(name: str, max_bytes: int = _MAX_VARINT_BYTES) -> Column:
    """Zig-zag varint of a long column (by name) as hex text."""
    return F.expr(varint_hex_sql(_quote(name), max_bytes))


def double_hex(name: str) -> Column:
    """A double column (by name) as eight little-endian IEEE-754 bytes, in hex."""
    return F.expr(double_hex_sql(_quote(name)))


def nullable_string_hex(name: str, null_first: bool) -> Column:
    """A nullable string column (by name) as an Avro union, in hex."""
    return F.hex(F.expr(nullable_string_bytes_sql(_quote(name), null_first)))


def _field_bytes_sql(name: str, kind: str, nullable: bool) -> str:
    e = _quote(name)
    if nullable:
        return nullable_string_bytes_sql(e, null_first=False)
    if kind == "long":
        return _varint_bytes_sql(e)
    if kind == "int":
        return _varint_bytes_sql(e, _INT_VARINT_BYTES)
    if kind == "double":
        return f"unhex({double_hex_sql(e)})"
    return _string_bytes_sql(e)


def flat_record_avro(prefix: str = "") -> Column:
    """Bare Avro bytes of a flat record held in the 22 flat columns."""
    return F.expr("concat(" + ", ".join(_field_bytes_sql(prefix + name, kind, nullable)
                                        for name, kind, nullable in FLAT_FIELDS) + ")")


def first_missing_flat_field() -> Column:
    """Name of the first null required flat field in wire order, else null."""
    reason = None
    for name, _, nullable in FLAT_FIELDS:
        if nullable:
            continue
        reason = (F.when(F.col(name).isNull(), F.lit(name)) if reason is None
                  else reason.when(F.col(name).isNull(), F.lit(name)))
    return reason


def summary_record_avro() -> Column:
    """Bare Avro bytes of the nested summary record (``user`` and ``entities`` structs)."""
    def mention(m: str) -> str:
        return (f"concat({_varint_bytes_sql(f'{m}.id')}, {_string_bytes_sql(f'{m}.id_str')}, "
                f"{_string_bytes_sql(f'{m}.screen_name')}, {_string_bytes_sql(f'{m}.name')})")

    parts = [
        _varint_bytes_sql("`id`"),
        *[_string_bytes_sql(f"`{c}`") for c in ("id_str", "created_at", "timestamp_ms", "lang",
                                                  "text")],
        _varint_bytes_sql("`user`.`id`"),
        *[_string_bytes_sql(f"`user`.`{c}`") for c in ("id_str", "name", "screen_name")],
        *[nullable_string_bytes_sql(f"`user`.`{c}`", null_first=True)
          for c in ("location", "url", "description")],
        _varint_bytes_sql("`user`.`followers_count`"),
        _varint_bytes_sql("`user`.`friends_count`"),
        _array_bytes_sql("`entities`.`hashtags`", lambda h: _string_bytes_sql(f"{h}.text")),
        _array_bytes_sql("`entities`.`user_mentions`", mention),
    ]
    return F.expr(f"concat({', '.join(parts)})")


def summary_record_complete() -> Column:
    """True when every required summary field, nested ones included, is present."""
    u, e = F.col("user"), F.col("entities")
    cond = u.isNotNull()
    for c in ("id", "id_str", "created_at", "timestamp_ms", "lang", "text"):
        cond = cond & F.col(c).isNotNull()
    for c in ("id", "id_str", "name", "screen_name", "followers_count", "friends_count"):
        cond = cond & u[c].isNotNull()
    cond = cond & F.forall(e["hashtags"], lambda h: h.isNotNull() & h["text"].isNotNull())
    cond = cond & F.forall(e["user_mentions"], lambda m: m.isNotNull() & m["id"].isNotNull()
                           & m["id_str"].isNotNull() & m["screen_name"].isNotNull()
                           & m["name"].isNotNull())
    return cond
