"""Secrets in texts: strong patterns, and weak parts of credentials that only count together.

Everything is a column expression over one text, so the scan neither shuffles nor leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.storage import TOGETHER, bound, running, table

#: Strong patterns, the group whose length decides, and its least length.
STRONG = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

#: Parts that are harmless alone: who signs in, what with, and where.
WEAK = {
    "identifier": r"""(?i:user(?:name)?|login|account|client_?id|(?:access_)?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "key": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,64}[0-9])(?=[0-9+/_-]{0,64}[A-Za-z])[A-Za-z0-9+/_-]{20,}",
    "endpoint": r"""(?i:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]+)?(?![0-9.])""",
}

#: Characters between two parts that are still taken for one credential.
SCOPE = 200

SPAN = "array<struct<start: int, rank: int, end: int, kind: string>>"


def matches(text: Column, kind: str, rank: int, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Spans of the leftmost, non-overlapping matches whose `group` has `least` characters, as SPAN.

    Matches and the text between them take turns, so their lengths add up to the positions.
    """
    found = F.arrays_zip(
        F.transform(F.split(text, pattern), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.char_length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.char_length).alias("part"),
    )

    def spans(found: Column) -> Column:
        ends = running(found, F.lit(0), lambda at, x: at + x["gap"] + F.coalesce(x["size"], F.lit(0)), "int")
        placed = F.zip_with(found, ends, lambda x, end: F.struct(x["part"].alias("part"), (end - x["size"]).alias("start"), end.alias("end")))
        kept = F.filter(placed, lambda x: x["part"] >= least)
        return F.transform(kept, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind")))

    return F.when(text.rlike(pattern), bound(found, spans)).otherwise(F.array().cast(SPAN))


def _beside(parts: Column, chosen: Callable[[Column], Column], scope: int) -> Column:
    """For each of the parts, in order of start, whether a chosen one lies less than `scope` characters away.

    Of those before it, only the last end counts, and of those behind it only the first start.
    """
    before = running(parts, F.lit(-(1 << 30)), lambda end, x: F.when(chosen(x), F.greatest(end, x["end"])).otherwise(end), "int")
    behind = F.reverse(running(F.reverse(parts), F.lit(1 << 30), lambda start, x: F.when(chosen(x), F.least(start, x["start"])).otherwise(start), "int"))
    reach = F.arrays_zip(before.alias("before"), behind.alias("behind"))
    return F.zip_with(parts, reach, lambda x, y: (y["before"] > x["start"] - scope) | (y["behind"] < x["end"] + scope))


def with_spans(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """`docs` with the columns strong_spans and all_spans, both ordered by start.

    Weak parts are added where the intervals of `scope` characters around them meet those of their
    complements: an identifier and a key need each other, an endpoint needs both. A strong span
    takes part as identifier (access) or key (assign, hex), and a weak part inside one is not
    repeated. Null text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    strong = F.concat(*(matches(text, kind, rank, *rule) for rank, (kind, rule) in enumerate(STRONG.items())))
    weak = F.concat(*(matches(text, kind, rank, pattern) for rank, (kind, pattern) in enumerate(WEAK.items(), len(STRONG))))

    def is_strong(x: Column) -> Column:
        return x["rank"] < len(STRONG)

    def apart(parts: Column) -> Column:
        """Without the weak parts that overlap a strong one."""
        tested = F.arrays_zip(parts.alias("part"), _beside(parts, is_strong, 0).alias("covered"))
        return F.transform(F.filter(tested, lambda x: is_strong(x["part"]) | ~x["covered"]), lambda x: x["part"])

    def linked(parts: Column) -> Column:
        """Without the weak parts that lack a complement."""
        by_identifier = _beside(parts, lambda x: x["kind"].isin("access", "identifier"), scope)
        by_key = _beside(parts, lambda x: x["kind"].isin("assign", "hex", "key"), scope)
        tested = F.arrays_zip(parts.alias("part"), by_identifier.alias("by_identifier"), by_key.alias("by_key"))
        return F.transform(F.filter(tested, lambda x: is_strong(x["part"]) | (x["by_identifier"] & x["by_key"])), lambda x: x["part"])

    def both(parts: Column) -> Column:
        weak_too = F.exists(parts, lambda x: ~is_strong(x))
        return F.struct(F.filter(parts, is_strong).alias("strong"), F.when(weak_too, bound(apart(parts), linked)).otherwise(parts).alias("all"))

    docs = docs.withColumn("found_spans", bound(F.array_sort(F.concat(strong, weak)), both))
    return docs.withColumns({"strong_spans": F.col("found_spans.strong"), "all_spans": F.col("found_spans.all")}).drop("found_spans")


def listed(spans: Column) -> Column:
    """Spans as text, `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _without(text: Column, spans: Column) -> Column:
    """The text with `[secret]` for each span; of spans that overlap, for the first."""

    def cuts(spans: Column) -> Column:
        """Where each text between spans begins and ends; the last has no end."""
        ends = running(spans, F.lit(0), lambda end, x: F.greatest(end, x["end"]), "int")
        begins = F.concat(F.array(F.lit(0)), ends)
        return F.zip_with(begins, F.transform(spans, lambda x: x["start"]), lambda a, b: F.struct(a.alias("begin"), b.alias("end")))

    def part(cuts: Column) -> Column:
        """Finding a place in a text takes time in proportion to what lies before, so the text of some cuts is copied first."""
        first, last = cuts[0]["begin"], F.element_at(cuts, -1)["end"]
        copied = F.substring(text, first + 1, F.when(last.isNull(), F.char_length(text)).otherwise(F.greatest(F.lit(0), last - first)))

        def piece(copied: Column, x: Column) -> Column:
            between = F.substring(copied, x["begin"] - first + 1, F.coalesce(x["end"] - x["begin"], F.char_length(copied)))
            return F.when(x["end"].isNull(), between).when(x["end"] >= x["begin"], F.concat(between, F.lit("[secret]"))).otherwise("")

        return bound(copied, lambda copied: F.array_join(F.transform(cuts, lambda x: piece(copied, x)), ""))

    def parts(cuts: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(cuts) - 1) / TOGETHER).cast("int"))
        return F.array_join(F.transform(numbers, lambda i: bound(F.slice(cuts, i * TOGETHER + 1, F.lit(TOGETHER)), part)), "")

    return bound(bound(spans, cuts), parts)


def redacted(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The documents with each secret replaced by `[secret]`; all columns stay, others are untouched."""
    columns = docs.columns
    found = with_spans(docs.select(F.struct(*(F.col(f"`{x}`") for x in columns)).alias("row"), "text"), scope)
    text = F.when(F.size("all_spans") > 0, _without(F.col("text"), F.col("all_spans"))).otherwise(F.col("text"))
    return found.select(*(text.alias(x) if x == "text" else F.col("row").getField(x).alias(x) for x in columns))


def secret_report(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Per document: doc_id, counts of the strong kinds, a digest of their spans, and all spans."""
    found = with_spans(docs.select("doc_id", "text"), scope)
    kinds = F.transform("strong_spans", lambda x: x["kind"])
    counts = [(F.size("strong_spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in STRONG]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("strong_spans")).cast("binary"), 256).alias("base_sha256"), listed(F.col("all_spans")).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(table(spark, root, "documents"))
