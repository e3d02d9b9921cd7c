"""Feed decoding: raw lines to typed common events, with misfits set aside.

Both formats decode in one projection over the line table, with no Python on
the data path, so a feed scan, its decoding and its typing run as a single
code-generated stage and never shuffle.

Every line gives exactly one row. Valid lines get ``partition`` = their record
type; the others get ``partition`` = ``'B'``, the raw line and the first
reason that applies, in this order:

* ``malformed``: not a JSON object, or fewer than three CSV fields;
* ``unknown_type``: the tag is not exactly ``T`` or ``Q``;
* ``missing_field``: a needed field is absent, null or empty;
* ``bad_value``: a needed field does not read as its type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.functions.parse import is_blank, parse_as, strip_space
from tapeline.schema import (
    ACCEPTED_FIELDS, EVENT_FIELDS, FIELD_KIND, HEADER_FIELDS, JSON_KEY_TO_FIELD, QUOTE_PAYLOAD,
    TRADE_PAYLOAD,
)

TEXT_FIELDS = EVENT_FIELDS
STRUCTURE_OK = "structure_ok"


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def decode_csv(lines: DataFrame) -> DataFrame:
    """Split CSV lines into the common event fields, as text.

    The value is split at every comma, with no quoting or trimming. Field 3
    picks the layout: ``T`` reads a trade price and size from fields 8-9,
    ``Q`` bid and ask price and size from fields 8-11; later fields are
    ignored. Adds ``n_fields``, ``structure_ok`` (three fields or more) and the
    13 event fields as text; lines with under three fields get NULL fields.
    """
    fields = F.split(F.col("value"), ",", -1)
    n = F.size(fields)
    ok = n >= 3

    def field(i: int) -> Column:
        return F.get(fields, i - 1)

    tag = field(3)
    cols = {name: F.when(ok, field(i)) for i, name in enumerate(HEADER_FIELDS, start=1)}
    for i, name in enumerate(TRADE_PAYLOAD, start=8):
        cols[name] = F.when(ok & (tag == "T"), field(i))
    for i, name in enumerate(QUOTE_PAYLOAD, start=8):
        cols[name] = F.when(ok & (tag == "Q"), field(i))
    return lines.select("*", n.alias("n_fields"), ok.alias(STRUCTURE_OK),
                        *[cols[name].alias(name) for name in TEXT_FIELDS])


_END_KEY = "_end"
_JSON_TEXT_SCHEMA = T.ArrayType(T.StructType(
    [T.StructField(k, T.StringType()) for k in [*JSON_KEY_TO_FIELD, _END_KEY]]))
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_HAS_FLOAT = r":\s*-?[0-9]+[.eE]"
_FLOAT = r"^-?[0-9]+[.eE][0-9eE.+\-]*$"
_FLOAT_VALUE = r"-?(?=[0-9]++[.eE])(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?[0-9]++)?+(?=\s*[,}])"
# From the end of the match before, over whole strings, up to the next key with a float.
_TO_NEXT_FLOAT = rf'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*{_FLOAT_VALUE}))*+:\s*)({_FLOAT_VALUE})'


def _top_level(value: Column) -> Column:
    """A JSON object without string values, and with ``null`` for nested objects and arrays."""
    text = r'"(?:[^"\\]|\\.)*+"'
    bare = F.regexp_replace(value, rf"({text}\s*:)|{text}", "$1")
    inner = F.regexp_replace(bare, r"^\s*\{|\}\s*$", "")
    # Each pass takes out the innermost level; there are at most as many levels as opening brackets.
    openings = F.length(inner) - F.length(F.translate(inner, "{[", ""))
    flat = F.aggregate(F.sequence(F.lit(1), openings), inner,
                       lambda rest, _: F.regexp_replace(rest, r"\{[^{}\[\]]*\}|\[[^{}\[\]]*\]", "null"))
    return F.concat(F.when(openings > 0, flat).otherwise(inner), F.lit("}"))


def _literal_number(top_level: Column, key: str) -> Column:
    """The number token of ``key`` exactly as written, or NULL.

    Spark's JSON readers re-render floats (``12.50`` becomes ``12.5``), so the
    token is taken from the line itself; of a repeated key the last one counts,
    as it does for the reader.
    """
    tokens = F.regexp_extract_all(
        top_level, F.lit(rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+\-]*)\s*(?=[,}}])'), F.lit(1))
    return F.try_element_at(tokens, F.lit(-1))


def decode_json(lines: DataFrame) -> DataFrame:
    """Read JSON lines into the common event fields, as text.

    Adds ``is_object`` (the value is one JSON object, surrounding white space
    allowed), ``structure_ok`` (the same) and the 13 event fields as text,
    renamed from the feed keys. String values give their unescaped content,
    numbers and booleans their literal text; an absent key or a null gives
    NULL. ``event_type`` picks the trade or quote payload keys.
    """
    # The line is read as the first of two array elements. The second, which no line can
    # foresee, is reached only if exactly one value comes before it.
    end = F.xxhash64("value").cast("string")
    # The reader re-renders floats. In objects without inner ones they are quoted first, so that it
    # keeps them as written; in the others their text is looked up for each key.
    value = F.col("value")
    has_float = value.rlike(_HAS_FLOAT)
    simple = F.length(value) - F.length(F.translate(value, "{[", "")) == 1
    quoted = F.when(has_float & simple, F.regexp_replace(value, _TO_NEXT_FLOAT, '$1"$2"')).otherwise(value)
    parsed = F.from_json(F.concat(F.lit("["), quoted, F.lit(f',{{"{_END_KEY}":"'), end, F.lit('"}]')),
                         _JSON_TEXT_SCHEMA, _JSON_OPTIONS)
    complete = (F.size("_objects") == 2) & (F.col("_objects")[1][_END_KEY] == end)
    stage = (lines.select("*", parsed.alias("_objects"))
             .select(*lines.columns, F.when(complete, F.col("_objects")[0]).alias("_j"),
                     F.when(has_float & ~simple, _top_level(value)).alias("_top")))
    trimmed = strip_space(F.col("value"))
    is_object = F.coalesce(
        trimmed.startswith("{") & trimmed.endswith("}") & F.col("_j").isNotNull(), F.lit(False))

    def key_text(key: str) -> Column:
        # Only float-looking text needs the literal token from the line; a number
        # sent as a string has none.
        text = F.col(f"_j.{key}")
        literal = _literal_number(F.col("_top"), key)
        same = literal.try_cast("double") == text.try_cast("double")
        return F.when(F.col("_top").isNotNull() & text.rlike(_FLOAT) & same, literal).otherwise(text)

    tag = F.col("_j.event_type")
    cols = {}
    for key, name in JSON_KEY_TO_FIELD.items():
        text = key_text(key)
        if name in TRADE_PAYLOAD:
            cols[name] = F.when(is_object & (tag == "T"), text)
        elif name in QUOTE_PAYLOAD:
            cols[name] = F.when(is_object & (tag == "Q"), text)
        else:
            cols[name] = F.when(is_object, text)
    return stage.select(*[c for c in lines.columns], is_object.alias("is_object"),
                        is_object.alias(STRUCTURE_OK),
                        *[cols[name].alias(name) for name in TEXT_FIELDS])


def conform(decoded: DataFrame) -> DataFrame:
    """Cast the text event fields to the typed common schema.

    Values that do not read as their type become NULL; ``rec_type``,
    ``symbol`` and ``exchange`` are copied unchanged. Nothing is dropped or
    routed. Other columns pass through.
    """
    keep = [c for c in decoded.columns if c not in TEXT_FIELDS]
    return decoded.select(*keep, *[parse_as(F.col(n), FIELD_KIND[n]).alias(n) for n in TEXT_FIELDS])


def classify(decoded: DataFrame) -> DataFrame:
    """Type the decoded text and route each line to ``T``, ``Q`` or ``B``.

    Adds the typed event fields, ``partition``, ``raw`` and ``reject_reason``
    and drops the text fields. Other columns pass through.
    """
    keep = [c for c in decoded.columns if c not in TEXT_FIELDS]
    # First step: typed values next to their text, so each pattern test runs once. The
    # task number keeps them there: Spark moves no filter past a column that depends on the
    # task, and would otherwise copy all of decoding into each filter on a decoded column.
    typed = decoded.select(
        *keep,
        F.spark_partition_id().alias("_task"),
        *[F.col(n).alias(f"_s_{n}") for n in TEXT_FIELDS],
        *[parse_as(F.col(n), FIELD_KIND[n]).alias(f"_v_{n}") for n in TEXT_FIELDS],
    )

    def missing(names: list[str]) -> Column:
        return _any([is_blank(F.col(f"_s_{n}"), FIELD_KIND[n]) for n in names])

    def bad(names: list[str]) -> Column:
        return _any([F.col(f"_v_{n}").isNull() for n in names if FIELD_KIND[n] != "text"])

    tag = F.col("_s_rec_type")
    trade_fields = HEADER_FIELDS + TRADE_PAYLOAD
    quote_fields = HEADER_FIELDS + QUOTE_PAYLOAD
    is_trade = F.coalesce(tag == "T", F.lit(False))
    is_quote = F.coalesce(tag == "Q", F.lit(False))
    reason = (
        F.when(~F.col(STRUCTURE_OK) | (F.col("_task") < 0), F.lit("malformed"))
        .when(~(is_trade | is_quote), F.lit("unknown_type"))
        .when((is_trade & missing(trade_fields)) | (is_quote & missing(quote_fields)),
              F.lit("missing_field"))
        .when((is_trade & bad(trade_fields)) | (is_quote & bad(quote_fields)), F.lit("bad_value"))
    )
    routed = typed.withColumn("reject_reason", reason)
    valid = F.col("reject_reason").isNull()
    out = {}
    for n in HEADER_FIELDS:
        out[n] = F.when(valid, F.col(f"_v_{n}"))
    for n in TRADE_PAYLOAD:
        out[n] = F.when(valid & is_trade, F.col(f"_v_{n}"))
    for n in QUOTE_PAYLOAD:
        out[n] = F.when(valid & is_quote, F.col(f"_v_{n}"))
    out["partition"] = F.when(valid, tag).otherwise(F.lit("B"))
    out["raw"] = F.when(~valid, F.col("value"))
    out["reject_reason"] = F.col("reject_reason")
    return routed.select(*keep, *[out[n].alias(n) for n in ACCEPTED_FIELDS])


def ingest_lines(lines: DataFrame, fmt: str) -> DataFrame:
    """Decode, type and route landed lines of one feed format."""
    if fmt == "csv":
        decoded = decode_csv(lines)
    elif fmt == "json":
        decoded = decode_json(lines)
    else:
        raise ValueError(f"unknown feed format: {fmt!r}")
    return classify(decoded)


def merge_feeds(*events: DataFrame) -> DataFrame:
    """Union decoded feeds by column name, keeping every row."""
    return reduce(lambda a, b: a.unionByName(b), events)
