"""Secrets in documents, with linked parts of multipart credentials.

Strong finds count by themselves: assignments such as ``token = "..."``, access
identifiers and long hexadecimal strings. Weak finds look like a part of a
credential but also occur elsewhere: a bare 40-character value, or an endpoint.
They are reported only next to a complementary part: a value near an access
identifier, an endpoint near an access identifier or a secret.

All offsets count code points; the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm.storage import Workspace

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Hexadecimal values are strong finds already.
VALUE = r"(?<![A-Za-z0-9+/=])(?![0-9a-f]{40})[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = (r"""https?://[^\s"'<>]+|(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]+)?(?![0-9.])""")
KINDS = ("assign", "access", "hex", "value", "endpoint")
#: Distance in characters within which parts belong together.
SCOPE = 300
MASK = "[secret]"


def _matches(regex: str, kind: int) -> Column:
    """The matches of a pattern in ``text``, each with the length of the text before it.

    Splitting at the pattern gives the gaps between the matches, so positions
    follow from lengths. Of an assignment, the length of the value is kept too.
    The last entry is the text after the last match, with a match of length 0.
    """
    text, pattern = F.col("text"), F.lit(regex)

    def part(gap: Column, match: Column) -> Column:
        value = F.length(F.regexp_extract(match, regex, 1)) if kind == 0 else F.length(match)
        return F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"),
                        F.coalesce(F.length(match), F.lit(0)).alias("length"), value.alias("value"))

    found = F.zip_with(F.split(text, regex, -1), F.regexp_extract_all(text, pattern, F.lit(0)), part)
    return F.when(F.rlike(text, pattern), found).otherwise(F.slice(found, 1, 0))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The spans of each distinct text: ``(doc_id, text_hash, spans)``.

    ``docs`` has ``doc_id`` and ``text``. ``spans`` is an array of structs
    ``(start, kind, end)`` in order, ``kind`` being an index into ``KINDS``.
    Texts without spans, empty and NULL texts have no row. Repeated rows share
    one. ``text_hash`` is ``xxhash64(text)``.
    """
    work = Workspace(docs.sparkSession, "secrets")
    found = (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
             .withColumn("strong", F.concat(_matches(ASSIGN, 0), _matches(ACCESS, 1), _matches(HEX, 2)))
             .where("size(strong) > 0")
             .withColumn("weak", F.concat(_matches(VALUE, 3), _matches(ENDPOINT, 4)))
             .select("doc_id", "text_hash", F.concat("strong", "weak").alias("parts"))
             .dropDuplicates(["doc_id", "text_hash"]))
    text = ["doc_id", "text_hash"]
    so_far = Window.partitionBy(*text, "kind").orderBy("i")
    spans = work.keep(
        found.select(*text, F.posexplode("parts").alias("i", "p")).select(*text, "i", "p.*")
        .withColumn("end", F.sum(F.expr("gap + length")).over(so_far))
        .where("length > 0 AND value >= 8")
        .select(*text, "kind", (F.col("end") - F.col("length")).alias("start"), "end"), "spans")

    # Interval join on cells as wide as the scope. A cell needs only its outermost parts.
    strong = spans.where("kind <= 2")
    anchors = (strong.withColumn("cell", F.explode(F.expr(
                   f"sequence(start div {scope}, (end - 1) div {scope})")))
               .groupBy(*text, "cell", (F.col("kind") == 1).alias("is_access"))
               .agg(F.min("start").alias("first"), F.max("end").alias("last")))
    weak = (spans.where("kind >= 3")
            .withColumn("cell", F.explode(F.expr(
                f"sequence(start div {scope} - 1, (end - 1) div {scope} + 1)"))))
    near = (weak.alias("w").join(anchors.alias("a"), F.expr(f"""
                w.doc_id <=> a.doc_id AND w.text_hash = a.text_hash AND w.cell = a.cell
                AND (a.is_access OR w.kind = 4)
                AND a.first < w.end + {scope} AND a.last > w.start - {scope}"""), "left_semi")
            .select(*text, "kind", "start", "end").distinct())
    return (strong.union(near).groupBy(*text)
            .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")))


def with_spans(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``docs`` as structs ``row``, each with the ``spans`` of its text or an empty array."""
    found = find_secrets(docs, scope).withColumnsRenamed({"doc_id": "d", "text_hash": "h"})
    rows = docs.select(F.struct(*docs.columns).alias("row"), docs["doc_id"].alias("i"),
                       F.xxhash64(docs["text"]).alias("t"))
    return (rows.join(found, F.expr("i <=> d AND t = h"), "left")
            .select("row", F.expr("coalesce(spans, array())").alias("spans")))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by a mask; all columns and rows stay."""
    masked = F.expr(f"""
        IF(size(spans) = 0, row.text, aggregate(spans,
           named_struct('out', '', 'at', 0L),
           (s, x) -> IF(x.end <= s.at, s, named_struct(
               'out', concat(s.out, IF(x.start >= s.at, concat(
                   substring(row.text, CAST(s.at + 1 AS int), CAST(x.start - s.at AS int)), '{MASK}'), '')),
               'at', x.end)),
           s -> concat(s.out, substring(row.text, CAST(s.at + 1 AS int)))))""")
    columns = [masked.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    return with_spans(docs).select(*columns)
