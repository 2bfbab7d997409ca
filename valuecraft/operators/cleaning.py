"""From raw order-item rows to clean lines and quarantined rows.

A clean line is a row whose order time is blank or a real instant, that
names a product and orders a positive quantity; copies of one ``line_id``
collapse to one row. Rows whose order time is text that is no instant go to
quarantine with their raw text, one per ``line_id``.

Row filters (region, time window) commute with the de-duplication because
copies are identical, so callers pass them in and they run *before* the one
shuffle on ``line_id``; the region test then reaches the Parquet scan as a
pushed filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuecraft.functions.columns import line_amount, ntz_literal, parse_created, strip_space, year_month

CLEAN_COLUMNS = (
    "line_id",
    "order_id",
    "ts",
    "region",
    "product_id",
    "quantity",
    "unit_price_net",
    "amount",
    "year_month",
    "export_id",
    "loaded_at",
)

QUARANTINE_COLUMNS = ("line_id", "order_id", "created", "region", "export_id", "loaded_at", "reason")


def with_time(raw: DataFrame) -> DataFrame:
    """Add the parsed order time ``ts`` and ``created_kind`` ('ok', 'blank' or 'bad')."""
    parsed = raw.withColumn("ts", parse_created("created"))
    blank = strip_space("created")
    kind = (
        F.when(blank.isNull() | (blank == ""), F.lit("blank"))
        .when(F.col("ts").isNull(), F.lit("bad"))
        .otherwise(F.lit("ok"))
    )
    return parsed.withColumn("created_kind", kind)


def with_derived(df: DataFrame) -> DataFrame:
    """Add ``amount`` (quantity x price) and ``year_month`` (from ``ts``)."""
    return df.withColumns({"amount": line_amount("quantity", "unit_price_net"), "year_month": year_month("ts")})


def parse_lines(raw: DataFrame) -> DataFrame:
    """Add ``ts``, ``created_kind``, ``amount`` and ``year_month`` to raw rows (one narrow stage)."""
    return with_derived(with_time(raw))


def usable_line() -> Column:
    """Condition for a parsed row to be a clean line (before de-duplication).

    A null quantity fails (a null condition keeps no row); the product and
    quantity tests reach the Parquet scan as pushed filters.
    """
    return F.col("product_id").isNotNull() & (F.col("quantity") > 0) & (F.col("created_kind") != "bad")


def dedupe_lines(df: DataFrame) -> DataFrame:
    """One row per ``line_id``; rows that share a ``line_id`` are identical copies.

    The shuffle is keyed on ``line_id``. Because copies agree in every
    column, carried string columns join the key without changing the
    result; every other carried column is fixed-width, so the aggregation
    runs hash-based with a map-side pre-merge instead of sorting.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != "line_id"]
    return df.dropDuplicates(["line_id", *text_cols])


# Derived columns and the stored columns they are computed from after de-duplication.
_DERIVED_FROM = {"amount": ("quantity", "unit_price_net"), "year_month": ("ts",)}


def clean_lines(
    raw: DataFrame, where: Column | None = None, columns: tuple[str, ...] = CLEAN_COLUMNS, keep_copies: bool = False
) -> DataFrame:
    """Clean lines of ``raw``, optionally restricted by ``where`` (raw or parsed columns).

    ``columns`` limits what is carried through the ``line_id`` shuffle; jobs
    that aggregate ask only for the columns they read. ``amount`` and
    ``year_month`` are computed after the shuffle from the narrow stored
    columns, which keeps the wide decimal out of it. With ``keep_copies``
    lines that were delivered twice stay in twice and nothing is shuffled,
    for results that copies cannot change: distinct counts, lists, extremes.
    """
    parsed = with_time(raw)
    # Cheap tests first: the time parsing then runs only on rows that could stay.
    keep = usable_line() if where is None else where & usable_line()
    carried = [] if keep_copies else ["line_id"]
    for c in columns:
        carried.extend(_DERIVED_FROM.get(c, (c,)))
    carried = list(dict.fromkeys(carried))
    out = parsed.filter(keep).select(*carried)
    out = out if keep_copies else dedupe_lines(out)
    derived = {c: e for c, e in (("amount", line_amount("quantity", "unit_price_net")), ("year_month", year_month("ts"))) if c in columns}
    return out.withColumns(derived).select(*columns) if derived else out.select(*columns)


def quarantine_lines(raw: DataFrame) -> DataFrame:
    """Rows whose order time is unreadable text, one per ``line_id``, with the raw text."""
    parsed = parse_lines(raw).filter(F.col("created_kind") == "bad")
    return dedupe_lines(parsed.withColumn("reason", F.lit("unparseable created")).select(*QUARANTINE_COLUMNS))


def sorted_lines(raw: DataFrame) -> DataFrame:
    """Clean lines and quarantined rows from one scan and one shuffle, told apart by ``status``.

    ``status`` is 'clean' or 'quarantine'. Rows that are neither (a missing
    product, a quantity that is not positive) are dropped before the
    shuffle; copies share a ``line_id`` and therefore a status, so one
    de-duplication serves both. Clean rows carry the clean-line columns,
    quarantined rows the raw time text and the reason.
    """
    parsed = with_time(raw)
    bad = F.col("created_kind") == "bad"
    keep = bad | usable_line()
    base = [c for c in CLEAN_COLUMNS if c not in _DERIVED_FROM] + ["created"]
    rows = parsed.filter(keep).select(*dict.fromkeys(base), F.when(bad, F.lit("quarantine")).otherwise(F.lit("clean")).alias("status"))
    deduped = dedupe_lines(rows)
    return with_derived(deduped).withColumn(
        "reason", F.when(F.col("status") == "quarantine", F.lit("unparseable created"))
    )


def region_is(region: str) -> Column:
    """Exact match on the stored region text: case, spaces and Unicode form all count."""
    return F.col("region") == F.lit(region)


def ts_in_window(start, end, col: str = "ts") -> Column:
    """Half-open window ``start <= ts < end`` on the parsed time; null times never match."""
    t = F.col(col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (t >= ntz_literal(start))
    if end is not None:
        cond = cond & (t < ntz_literal(end))
    return cond & t.isNotNull()
