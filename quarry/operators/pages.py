"""Fetched API pages -> flattened records -> character records, with quarantines.

Bodies are parsed into VARIANT values; every structural and type check
reads JSON types from the variant (``schema_of_variant``), so a string "12"
never passes for a number and nothing is coerced.  Of a key given twice the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.json_text import accept_repeated_keys, sole_json_value
from quarry.schemas import CHARACTER_FIELDS

_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1
_TEXT_FIELDS = ["name", "status", "species", "gender", "image", "url", "created"]


def _results(body: Column) -> Column:
    """The body's results array as ARRAY<VARIANT>, or null when the body is not usable JSON."""
    return F.try_variant_get(sole_json_value(body), "$.results", "array<variant>")


def check_fetches(pages: DataFrame) -> DataFrame:
    """Every fetch with ``usable`` and ``results_count`` (null unless usable)."""
    accept_repeated_keys(pages.sparkSession)
    res = _results(F.col("body"))
    usable = (F.col("status_code") == 200) & F.col("body").isNotNull() & res.isNotNull()
    return pages.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn(
        "results_count", F.when(F.col("usable"), F.size(res)).cast("int")
    )


def collect_pages(pages: DataFrame) -> DataFrame:
    """Per (run, page) the usable fetch with the latest fetched_at (then larger fetch_id)."""
    chosen = (
        check_fetches(pages)
        .where("usable")
        .groupBy("run_id", "page")
        .agg(F.max_by(F.struct("fetch_id", "fetched_at", "results_count", "body"),
                      F.struct("fetched_at", "fetch_id")).alias("c"))
    )
    return chosen.select("run_id", "page", "c.fetch_id", "c.fetched_at", "c.results_count", "c.body")


def newest_usable_pages(pages: DataFrame) -> DataFrame:
    """Per page the fetch that :func:`collect_pages` chooses in the newest run with a usable one: run_id, page, body."""
    newest = check_fetches(pages).where("usable").groupBy("page").agg(
        F.max_by(F.struct("run_id", "body"), F.struct("run_id", "fetched_at", "fetch_id")).alias("c"))
    return newest.select("c.run_id", "page", "c.body")


def flatten_pages_variant(chosen: DataFrame) -> DataFrame:
    """One row per results element: run_id, page, pos (0-based) and the element as a VARIANT."""
    accept_repeated_keys(chosen.sparkSession)
    return chosen.select(
        "run_id", "page", F.posexplode(_results(F.col("body"))).alias("pos", "element")
    ).select("run_id", "page", F.col("pos").cast("int").alias("pos"), "element")


def flatten_pages(chosen: DataFrame) -> DataFrame:
    """One row per results element, the element as JSON text; repeats and page order kept."""
    return flatten_pages_variant(chosen).select("run_id", "page", "pos", F.to_json("element").alias("record"))


def _type(e: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(e, path, "variant"))


# JSON paths whose type decides whether a record conforms.
_TYPED_PATHS = (["$.id", "$.type", "$.episode", "$.origin", "$.location", "$.origin.name", "$.origin.url",
                 "$.location.name", "$.location.url"] + [f"$.{f}" for f in _TEXT_FIELDS])


def _type_name(path: str) -> str:
    return "t_" + path[2:].replace(".", "_")


def _with_types(df: DataFrame, element: str = "element") -> DataFrame:
    """Add ``_types``: the JSON type of every checked path, each computed once per record."""
    e = F.col(element)
    return df.withColumn("_types", F.struct(*[_type(e, p).alias(_type_name(p)) for p in _TYPED_PATHS]))


def _record_error(e: Column) -> Column:
    """Null when the element conforms to the character schema, else the first failed rule.

    Reads the per-path types in ``_types`` (see :func:`_with_types`).
    """

    def t(path: str) -> Column:
        return F.col(f"_types.{_type_name(path)}")

    id_t = t("$.id")
    checks: list[tuple[Column, str]] = [
        (id_t.isNull() & ~F.coalesce(F.schema_of_variant(e).startswith("OBJECT<"), F.lit(False)),
         "not a JSON object"),
        (id_t.isNull() | (id_t == "VOID"), "missing or null id"),
        (id_t != "BIGINT", "id is not an integer"),
    ]
    ident = F.variant_get(e, "$.id", "bigint")
    checks.append(((ident < _INT32_MIN) | (ident > _INT32_MAX), "id outside 32-bit range"))
    for f in _TEXT_FIELDS:
        ft = t(f"$.{f}")
        checks.append((ft.isNull() | (ft == "VOID"), f"missing or null {f}"))
        checks.append((ft != "STRING", f"{f} is not a string"))
    type_t = t("$.type")
    checks.append((type_t.isNotNull() & ~type_t.isin("STRING", "VOID"), "type is not a string"))
    for place in ["origin", "location"]:
        pt = t(f"$.{place}")
        checks.append((pt.isNull() | (pt == "VOID"), f"missing or null {place}"))
        checks.append((~pt.startswith("OBJECT<"), f"{place} is not an object"))
        for f in ["name", "url"]:
            ft = t(f"$.{place}.{f}")
            checks.append((ft.isNull() | (ft == "VOID"), f"missing or null {place}.{f}"))
            checks.append((ft != "STRING", f"{place}.{f} is not a string"))
    ep_t = t("$.episode")
    checks.append((ep_t.isNull() | (ep_t == "VOID"), "missing or null episode"))
    checks.append((~ep_t.isin("ARRAY<STRING>", "ARRAY<VOID>"), "episode is not a list of strings"))
    episodes = F.variant_get(e, "$.episode", "array<string>")
    checks.append((F.exists(episodes, lambda x: x.isNull()), "null inside episode"))
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(text)).otherwise(reason)
    return reason


def _record_values(e: Column) -> list[Column]:
    def place(p: str) -> Column:
        return F.struct(
            F.variant_get(e, f"$.{p}.name", "string").alias("name"),
            F.variant_get(e, f"$.{p}.url", "string").alias("url"),
        )

    cols = {
        "id": F.variant_get(e, "$.id", "int"),
        "type": F.try_variant_get(e, "$.type", "string"),
        "origin": place("origin"),
        "location": place("location"),
        "episode": F.variant_get(e, "$.episode", "array<string>"),
    }
    for f in _TEXT_FIELDS:
        cols[f] = F.variant_get(e, f"$.{f}", "string")
    return [cols[f].alias(f) for f in CHARACTER_FIELDS]


def check_records(flat: DataFrame) -> DataFrame:
    """Flattened elements with ``error`` (null when the element conforms)."""
    return _with_types(flat).withColumn("error", _record_error(F.col("element"))).drop("_types")


def conform_characters(flat: DataFrame) -> DataFrame:
    """Accepted records as typed character rows (undeclared keys dropped), keyed by run, page, pos."""
    checked = check_records(flat).where(F.col("error").isNull())
    return checked.select("run_id", "page", "pos", *_record_values(F.col("element")))


def character_rejects(flat: DataFrame) -> DataFrame:
    """Quarantine: flattened elements the character schema refuses, with where they came from."""
    checked = check_records(flat).where(F.col("error").isNotNull())
    return checked.select("run_id", "page", "pos", F.to_json("element").alias("record"),
                          F.col("error").alias("reason"))


def page_fetch_report(pages: DataFrame) -> DataFrame:
    """Per (run, page): attempts, failures, usability, first/last fetch and the chosen result count."""
    checked = check_fetches(pages)
    return checked.groupBy("run_id", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(~F.col("usable"), 1)).alias("failed"),
        F.bool_or("usable").alias("usable"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by(F.when(F.col("usable"), F.col("results_count")),
                 F.when(F.col("usable"), F.struct("fetched_at", "fetch_id"))).alias("results_count"),
    )


def pages_to_refetch(pages: DataFrame, run_id: int | None = None) -> DataFrame:
    """Pages of a run (default: the latest) in the overall page range that lack a usable fetch.

    ``attempted`` tells whether the run fetched the page at all.
    """
    spark = pages.sparkSession
    lo, hi, latest = pages.agg(F.min("page"), F.max("page"), F.max("run_id")).first()
    run = latest if run_id is None else run_id
    if lo is None:
        return spark.createDataFrame([], "run_id bigint, page bigint, attempted boolean")
    status = (
        check_fetches(pages.where(F.col("run_id") == F.lit(run)))
        .groupBy("page")
        .agg(F.bool_or("usable").alias("ok"))
    )
    pages_range = spark.range(lo, hi + 1).withColumnRenamed("id", "page")
    return (
        pages_range.join(status, "page", "left")
        .where(~F.coalesce(F.col("ok"), F.lit(False)))
        .select(F.lit(run).cast("long").alias("run_id"), "page", F.col("ok").isNotNull().alias("attempted"))
    )
