"""Event payloads: the producer's JSON encoding and its inverse.

An event is ``{"name": <string or null>}``.  The producer writes it as compact
JSON in UTF-8; the consumer receives raw bytes.  Decoding never raises: a
payload that is not valid UTF-8 holding one JSON object yields a null name.

Everything here is a built-in Spark expression.  The common payload shape,
``{"name":"<plain text>"}``, is decoded by one pattern match; only other
payloads are parsed as JSON, and only those pay for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.session import accept_repeated_members

# JSON white space, as the standard defines it.
_WS = r"[ \t\n\r]*"
# The producer's compact form with a name that needs no unescaping.
_PLAIN_EVENT = r'^\{"name":"[^"\\\x00-\x1f]*"\}\z'
# The next number outside strings, after everything before it since the last one.
_NUMBER = (
    r'\G([^"0-9\-]*+(?:"(?:[^"\\]++|\\.)*+"[^"0-9\-]*+)*+)'
    r"(-?[0-9][0-9.eE+\-]*+)"
)
# Variant kinds of JSON numbers.
_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value) -> Column:
    """The bytes as text when they are valid UTF-8, else null."""
    return F.try_validate_utf8(_col(value).cast("string"))


def parse_document(text) -> Column:
    """The one JSON document that the text holds, or null.

    Spark's parser ignores whatever follows a document.  Text after it is
    found by parsing once as the only element of an array and once as the only
    member of an object: nothing but white space fits both.
    """
    t = _col(text)
    element = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    return F.when(element.isNotNull() & member.isNotNull(), F.try_parse_json(t))


def is_plain_event(text) -> Column:
    """Whether the text is an event in the producer's compact form whose name needs no unescaping."""
    return F.coalesce(_col(text).rlike(_PLAIN_EVENT), F.lit(False))


def _is_object(t: Column) -> Column:
    return t.rlike("^" + _WS + r"\{")


def is_json_object(text) -> Column:
    """True when the text holds one JSON object, white space around it allowed."""
    t = _col(text)
    return F.coalesce(_is_object(t) & parse_document(t).isNotNull(), F.lit(False))


def _member_name(t: Column, parsed: Column) -> Column:
    """The name from a parsed payload: string and boolean text, numbers as written.

    A parsed number no longer tells how it was written, so that a payload whose
    name is one is parsed again with all its numbers in quotes.
    """
    kind = F.schema_of_variant(F.try_variant_get(parsed, "$.name", "variant"))
    quoted = F.regexp_replace(t, F.lit(_NUMBER), F.lit('$1"$2"'))
    return (
        F.when(kind.isin("STRING", "BOOLEAN"), F.try_variant_get(parsed, "$.name", "string"))
        .when(kind.rlike(_NUMBER_KIND), F.try_variant_get(F.try_parse_json(quoted), "$.name", "string"))
    )


def decode_name(value) -> Column:
    """Decode the event name from payload bytes.

    A string member gives its text with escapes resolved; a number or boolean
    gives its JSON text as written; anything else gives null.  Member names
    match case-sensitively and extra members are ignored.  For whole tables
    prefer ``with_decoded``, which evaluates each step once per row.
    """
    t = utf8_text(value)
    return F.when(t.rlike(_PLAIN_EVENT), t.substr(F.lit(10), F.length(t) - F.lit(11))).when(
        is_json_object(t), _member_name(t, parse_document(t))
    )


def payload_problem(value) -> Column:
    """Why a payload cannot be decoded, or null when it holds a JSON object.

    The first reason that applies: ``null_value``, ``empty``, ``invalid_utf8``,
    ``not_json_object``.
    """
    v = _col(value)
    t = utf8_text(v)
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(F.length(v) == 0, F.lit("empty"))
        .when(t.isNull(), F.lit("invalid_utf8"))
        .when(t.rlike(_PLAIN_EVENT), F.lit(None).cast("string"))
        .when(~is_json_object(t), F.lit("not_json_object"))
    )


def with_decoded(
    df: DataFrame,
    value: str = "value",
    name: str | None = "name",
    problem: str | None = None,
) -> DataFrame:
    """Add the decoded name and/or the payload problem class of column ``value``.

    The same rules as ``decode_name`` and ``payload_problem``, staged as
    columns so the text conversion, the plain-shape match and the JSON parse
    each run once per row, and the parse only for payloads outside the plain
    shape.  Helper columns are dropped again.  Objects that repeat a member
    decode by its last value; the session is set to accept them.
    """
    accept_repeated_members(df.sparkSession)
    p = "__tidelog_"
    t, plain, parsed, obj = (F.col(p + c) for c in ("t", "plain", "parsed", "obj"))
    staged = (
        df.withColumn(p + "t", utf8_text(value))
        .withColumn(p + "plain", F.coalesce(F.col(p + "t").rlike(_PLAIN_EVENT), F.lit(False)))
        .withColumn(p + "parsed", F.when(~F.col(p + "plain"), parse_document(F.col(p + "t"))))
        .withColumn(p + "obj", plain | F.coalesce(_is_object(t) & parsed.isNotNull(), F.lit(False)))
    )
    if name is not None:
        staged = staged.withColumn(
            name,
            F.when(plain, t.substr(F.lit(10), F.length(t) - F.lit(11))).when(obj, _member_name(t, parsed)),
        )
    if problem is not None:
        v = F.col(value)
        staged = staged.withColumn(
            problem,
            F.when(v.isNull(), F.lit("null_value"))
            .when(F.length(v) == 0, F.lit("empty"))
            .when(t.isNull(), F.lit("invalid_utf8"))
            .when(~obj, F.lit("not_json_object")),
        )
    return staged.drop(*(p + c for c in ("t", "plain", "parsed", "obj")))


def text_form_name(text) -> Column:
    """The name within an event's text form, unchanged; ``null`` stands for a null name.  Null for any other text."""
    t, start, end = _col(text), "EventMessage [name=", "]"
    name = t.substr(F.lit(len(start) + 1), F.length(t) - F.lit(len(start) + len(end)))
    return F.when(is_text_form(t) & (name != "null"), name)


def is_text_form(text) -> Column:
    """Whether a whole text is an event's text form, as ``event_text`` writes it."""
    return F.coalesce(_col(text).startswith("EventMessage [name=") & _col(text).endswith("]"), F.lit(False))


def encode_event(name) -> Column:
    """UTF-8 bytes of the compact JSON event ``{"name":...}``.

    Quotes and backslashes are escaped, control characters use the short
    escapes or upper-case ``\\u00XX``, and everything else, ``/`` and non-ASCII
    text included, stays plain UTF-8.  A null name is written as JSON null.
    """
    event = F.struct(_col(name).alias("name"))
    return F.to_json(event, {"ignoreNullFields": "false"}).cast("binary")


def event_text(name) -> Column:
    """The event bean's text form, ``EventMessage [name=<name>]``; null reads ``null``."""
    return F.format_string("EventMessage [name=%s]", _col(name))


def _hyphenate(hex32: Column) -> Column:
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def keyed_name(key) -> Column:
    """A replay-safe event name: the MD5 of the key's decimal text, grouped 8-4-4-4-12."""
    return _hyphenate(F.md5(_col(key).cast("string")))


def random_name() -> Column:
    """A fresh random version-4 UUID in canonical lower-case text."""
    return F.expr("uuid()")


def render_bytes(b) -> Column:
    """Readable form of a key or value: ``null``, its UTF-8 text, or ``0x`` and hex."""
    c = _col(b)
    t = utf8_text(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(t.isNotNull(), t)
        .otherwise(F.concat(F.lit("0x"), F.lower(F.hex(c))))
    )
