"""Find credentials in texts, and weaker parts of credentials that stand together.

Three kinds of span are secrets by themselves: an assignment to a password-like
name, a cloud access key, and a long run of hexadecimal digits.  Others mean
little alone: an account name, an opaque token, the address of a service.  They
are reported only where parts that complete them stand close by, which an
interval join within each document decides: the scope of a weak part is its
own span and ``REACH`` characters on either side.

Everything is built from Spark's own functions.  Positions are counted in code
points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.llm.store import stored

#: By kind: a pattern, the group whose length counts, its least length, the role.
BASE = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, "name"),
    "hex": (r"[0-9a-f]{24,}", 0, 24, "secret"),
}
WEAK = {
    "account": (r"""((?i:client|account|user|access_?key)_?(?i:id|name))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 2, 3, "name"),
    "opaque": (r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{32,}", 0, 32, "secret"),
    "endpoint": (r"""[a-z][a-z0-9+]*://[^\s"'<>]+""", 0, 8, "place"),
}
#: The roles that complete a weak part of each role.
COMPLETED_BY = {"name": ("secret",), "secret": ("name",), "place": ("secret", "name")}
#: Texts without any of these hold no reported span, unless an opaque token completes an endpoint.
HINT = r"(?i:passw|secret|token|api_?key|client_?|account_?|user_?|access_?key_?(?=id|name))|AKIA|[0-9a-f]{24}"

REACH = 200
_KEY = ["doc_id", "mark"]


def _found(text: Column, kind: str) -> Column:
    """The matches of a kind, each with the text between it and the one before; the tail has no match."""
    pattern, group, _, _ = (BASE | WEAK)[kind]
    parts = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    return F.struct(F.lit(kind).alias("kind"), F.arrays_zip(*(p.alias(n) for p, n in zip(parts, ("gap", "match", "value")))).alias("found"))


def _spans(docs: DataFrame) -> DataFrame:
    """All matches long enough: the document's key, kind, role, start and end."""
    kinds = BASE | WEAK
    text = F.col("text")
    hits = docs.where(text.rlike(HINT) | (text.contains("://") & text.rlike(WEAK["opaque"][0]))).distinct()
    rows = hits.select(*_KEY, F.explode(F.array(*(_found(F.col("text"), kind) for kind in kinds))).alias("k"))
    rows = rows.select(*_KEY, "k.kind", F.posexplode("k.found").alias("pos", "m"))
    size = F.length("m.match")
    upto = Window.partitionBy(*_KEY, "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("m.gap") + F.coalesce(size, F.lit(0))).over(upto)
    least = F.create_map(*(F.lit(x) for kind, (_, _, n, _) in kinds.items() for x in (kind, n)))
    role = F.create_map(*(F.lit(x) for kind, (_, _, _, role) in kinds.items() for x in (kind, role)))
    rows = rows.select(*_KEY, "kind", role[F.col("kind")].alias("role"), (end - size).alias("start"), end.alias("end"), (F.length("m.value") >= least[F.col("kind")]).alias("good"))
    return rows.where("good").drop("good")


def _completed(spans: DataFrame) -> DataFrame:
    """The weak parts whose scope holds a part that completes them."""
    bins = lambda low, high: F.explode(F.sequence(F.floor(low / REACH), F.floor(high / REACH))).alias("bin")
    weak = spans.where(F.col("kind").isin(*WEAK)).select("*", bins(F.col("start") - REACH, F.col("end") + REACH))
    near = spans.select(*(F.col(c).alias(f"near_{c}") for c in (*_KEY, "role", "start", "end")), bins(F.col("start"), F.col("end")).alias("near_bin"))
    fits = F.lit(False)
    for role, others in COMPLETED_BY.items():
        fits |= (F.col("role") == role) & F.col("near_role").isin(*others)
    apart = (F.col("near_start") >= F.col("end")) | (F.col("near_end") <= F.col("start"))
    close = (F.col("near_start") <= F.col("end") + REACH) & (F.col("near_end") >= F.col("start") - REACH)
    same = F.col("doc_id").eqNullSafe(F.col("near_doc_id")) & (F.col("mark") == F.col("near_mark")) & (F.col("bin") == F.col("near_bin"))
    return weak.join(near, same & fits & apart & close, "left_semi").drop("bin").distinct()


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document that has any: ``doc_id``, ``mark`` and its spans in order.

    ``mark`` is a hash of the text and tells apart rows that share an id or
    have none.  ``spans`` is an array of (start, place, kind, end), where place
    orders kinds that start together.  A null text counts as empty.  Equal rows
    give one row.
    """
    spans = stored(_spans(marked(docs).select(*_KEY, "text")), "spans")
    reported = spans.where(F.col("kind").isin(*BASE)).union(_completed(spans))
    place = F.array_position(F.array(*map(F.lit, BASE | WEAK)), F.col("kind"))
    span = F.struct("start", place.alias("place"), "kind", "end")
    return reported.groupBy(*_KEY).agg(F.sort_array(F.collect_list(span)).alias("spans"))


def marked(docs: DataFrame) -> DataFrame:
    """The documents with null texts made empty and a hash of each text as ``mark``."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"text": text, "mark": F.xxhash64(text)})


def with_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Marked documents with the ``spans`` found in them, an empty array where there are none."""
    found = found.select(F.col("doc_id").alias("found_id"), F.col("mark").alias("found_mark"), "spans")
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("mark") == F.col("found_mark"))
    none = F.array().cast(found.schema["spans"].dataType)
    return docs.join(found, same, "left").drop("found_id", "found_mark").withColumn("spans", F.coalesce("spans", none))


def redact(docs: DataFrame, sign: str = "[secret]") -> DataFrame:
    """The documents with every reported span replaced by a sign; spans that overlap become one.

    All columns and rows are kept, whatever their names, repeated rows and rows
    without an id too.  A null text becomes empty.
    """
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("at"))

    def cut(done: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        text = F.when(span["start"] >= done["at"], F.concat(done["text"], between, F.lit(sign))).otherwise(done["text"])
        return F.struct(text.alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    whole = lambda done: F.concat(done["text"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text")))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, cut, whole)).otherwise(F.col("text"))
    # The other columns go along as one, so that none can clash with those made here.
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    rows = with_spans(marked(rows), find_secrets(rows)).withColumn("text", clean)
    return rows.select(*("text" if name == "text" else F.col("row")[name].alias(name) for name in docs.columns))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
