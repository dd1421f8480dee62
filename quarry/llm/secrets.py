"""Find credentials in texts: single secrets by pattern, and multipart credentials by linking their parts.

Three patterns are reported on their own: assignments to a secret-like name,
access identifiers and long hexadecimal strings.  Three more are weak: account
names, mixed-character tokens and endpoints occur in harmless text too, so each
is reported only when the parts that complete it lie in the same scope, which
an interval join finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.columns import numbered_rows, whole_text

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: kind, pattern, group that holds the value, fewest characters of the value, part it plays in a credential, text without which it can't occur
KINDS = (
    ("assign", ASSIGN, 2, 6, "secret", None),
    ("access", r"AKIA[A-Z0-9]+", 0, 20, "identifier", "AKIA"),
    ("hex", r"[0-9a-f]{24,}", 0, 24, "secret", None),
    ("account", r"""(?i:\b(?:user(?:name)?|login|client_?id|account))["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 1, 3, "identifier", None),
    ("mixed", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{32,}={0,2}", 0, 32, "secret", None),
    ("endpoint", r"""[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""", 0, 8, "endpoint", "://"),
)
STRONG = ("assign", "access", "hex")

#: The other parts that must be near for a weak part of this kind to count.
COMPLETED_BY = {"account": ("secret",), "mixed": ("identifier",), "endpoint": ("identifier", "secret")}


def _matches(text: Column, pattern: str, group: int, needs: str | None) -> Column:
    """Per match: characters since the last match, characters of the match, characters of its value."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(
        F.slice(gaps, F.lit(1), F.size(gaps) - 1).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("value"),
    )
    present = text.contains(needs) if needs else text.rlike(pattern)
    return F.when(present, found)


def find_parts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, parts): row_no and doc_id of every row; row_no, kind, role, start, end of every part found, in code points."""
    text = whole_text()
    rows = numbered_rows(docs, "doc_id", *(_matches(text, pattern, group, needs).alias(kind) for kind, pattern, group, _, _, needs in KINDS))
    every = None
    for order, (kind, _, _, fewest, role, _) in enumerate(KINDS):
        found = rows.where(F.size(kind) > 0).select("row_no", F.posexplode(kind).alias("n", "m"))
        so_far = F.sum(F.col("m.gap") + F.col("m.size")).over(Window.partitionBy("row_no").orderBy("n"))
        found = found.select("row_no", F.lit(order).alias("kind_no"), F.lit(kind).alias("kind"), F.lit(role).alias("role"),
                             (so_far - F.col("m.size")).alias("start"), so_far.alias("end"), F.col("m.value").alias("value"))
        found = found.where(F.col("value") >= fewest).drop("value")
        every = found if every is None else every.unionByName(found)
    return rows.select("row_no", "doc_id"), every


def link_parts(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts that complementary parts complete: each needed role starts within ``reach`` characters of it.

    The join is by row and scope of ``reach`` characters, looking into the
    scopes on either side, so a scope holds a bounded number of parts.
    """
    scope = F.floor(F.col("start") / reach)
    weak = parts.where(~F.col("kind").isin(*STRONG)).withColumn("scope", F.explode(F.array(scope - 1, scope, scope + 1)))
    near = parts.select("row_no", scope.alias("scope"), F.col("role").alias("other"), F.col("start").alias("other_start"), F.col("end").alias("other_end"))
    pairs = weak.join(near, ["row_no", "scope"]).where(
        (F.abs(F.col("start") - F.col("other_start")) <= reach) & ((F.col("other_end") <= F.col("start")) | (F.col("end") <= F.col("other_start")))
    )
    needed = F.lit(False)
    for kind, roles in COMPLETED_BY.items():
        needed = needed | ((F.col("kind") == kind) & F.forall(F.array(*map(F.lit, roles)), lambda r: F.array_contains("near", r)))
    same = ["row_no", "kind_no", "kind", "role", "start", "end"]
    return pairs.groupBy(*same).agg(F.collect_set("other").alias("near")).where(needed).select(*same)


def scan_secrets(docs: DataFrame, reach: int = 300) -> DataFrame:
    """The secrets of every row.

    Returns row_no, doc_id and ``spans``: an array of (start, kind_no, end,
    kind), in order, positions in code points with the end exclusive; empty
    where a text has none, is empty or null.  Rows that repeat a doc_id each
    have their own result.
    """
    rows, parts = find_parts(docs)
    spans = parts.where(F.col("kind").isin(*STRONG)).unionByName(link_parts(parts, reach))
    spans = spans.groupBy("row_no").agg(F.sort_array(F.collect_list(F.struct("start", "kind_no", "end", "kind"))).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,kind_no:int,end:bigint,kind:string>>")
    return rows.join(spans, "row_no", "left").select("row_no", "doc_id", F.coalesce("spans", none).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(found: DataFrame) -> DataFrame:
    """Counts of the strong kinds, a digest of their spans, and all spans as text."""
    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in STRONG]
    return found.select("doc_id", *counts, F.sha2(_listed(strong).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
