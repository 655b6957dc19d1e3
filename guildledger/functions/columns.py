"""Column expressions and small DataFrame helpers used across the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AMOUNT = "decimal(20,8)"
VOLUME = "decimal(38,8)"
MICROS_PER_HOUR = 3_600_000_000


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def parse_amount(col: Column) -> Column:
    """Read listing amount text as a decimal; null when null or unreadable."""
    return strip_unicode(col).try_cast(AMOUNT)


def ts_text(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, plus ``.`` and six digits when there is a fraction."""
    whole = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    frac = F.unix_micros(col) % F.lit(1_000_000)
    return F.when(col.isNull(), F.lit(None)).when(
        frac == 0, whole
    ).otherwise(F.concat(whole, F.date_format(col, ".SSSSSS")))


CURSOR_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_cursor_text(col: Column, default: str) -> Column:
    """A feed cursor as an instant: '' means ``default``; bad text gives null."""
    text = F.when(col == "", F.lit(default)).otherwise(col)
    return F.when(text.rlike(CURSOR_PATTERN), text.try_cast("timestamp"))


def render_line(user: Column, text: Column) -> Column:
    """``user:`` for a null text, ``user: text`` otherwise."""
    return F.when(text.isNull(), F.concat(user, F.lit(":"))).otherwise(
        F.concat(user, F.lit(": "), text)
    )


def latest_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """The row with the greatest ``order`` per ``keys``; nulls in ``order`` rank lowest.

    Written as one ``max(struct)`` aggregate rather than a window so the engine
    combines map-side: a key holding a third of the rows is reduced before the
    shuffle instead of landing whole in one task.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *values]])


def positions_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    name: str = "position",
    descending_buckets: bool = False,
) -> DataFrame:
    """Number rows 1.. within ``partition`` by ``order``, without one task per partition.

    ``bucket`` must be a coarse value that never decreases along ``order`` (or
    never increases, with ``descending_buckets``). Rows are numbered within each
    (partition, bucket) and shifted by the row counts of the earlier buckets, so a
    channel or collection holding a third of the data is spread over many tasks.
    """
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*partition, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    bucket_order = F.col("_bucket").desc() if descending_buckets else F.col("_bucket").asc()
    before = Window.partitionBy(*partition).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *partition, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    local = F.row_number().over(Window.partitionBy(*partition, "_bucket").orderBy(*order))
    return (
        keyed.withColumn("_local", local)
        .join(offsets, [*partition, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )


# Rows a settings table (configured collections, cursors) may hold and still be broadcast.
MAX_SETTINGS_ROWS = 10_000


def bounded_broadcast(
    df: DataFrame, max_rows: int = MAX_SETTINGS_ROWS, bound: DataFrame | None = None
) -> DataFrame:
    """Broadcast ``df`` only after checking its size; above the limit, a shuffle join.

    ``bound`` is a small table whose row count caps ``df``'s (for example the
    configured collections under a table with a few rows per collection); it
    is counted instead of ``df`` so the check never computes ``df`` itself.
    At most ``max_rows + 1`` rows are counted.
    """
    source = df if bound is None else bound
    n = source.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def first_option(options: Column, name: str) -> Column:
    """Value of the first option called ``name`` in an array of (name, value)."""
    return F.try_element_at(F.filter(options, lambda o: o["name"] == F.lit(name)), F.lit(1))[
        "value"
    ]
