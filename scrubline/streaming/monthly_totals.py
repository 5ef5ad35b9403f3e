"""Monthly layoff totals that stay current while the newer feed arrives.

Each batch of the stream brings reports of events.  An event counts once, with the
count reported last, however often and however late it is reported.  Known events
are kept in a versioned table; a batch replaces only the companies that it names, and
the months change by the difference.

Both tables note the number of the batch they last took in, so a batch that comes
again after a stop changes neither of them twice.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.dates import MONTH_DAY_YEAR, parse_date_text, year_month
from scrubline.functions.numbers import parse_int_text
from scrubline.functions.text import FOLDED, ci, replace_literal, trim_spaces
from scrubline.plans.layoffs.pipeline import NON_US_MARKER
from scrubline.session import cut_lineage
from scrubline.sources.tables import FEED_B_SCHEMA
from scrubline.sources.versions import VersionedTable

# Versions of the event table that a reader puts together before it is written whole.
MOST_PARTS = 20
_EVENT = ["company", "location", "date"]
_MONTHS = "month string, events long, n_counts long, total long"


def reported_events(feed: DataFrame) -> DataFrame:
    """Rows of the newer feed that name an event, with ``latest``: when a count was reported, and the count."""
    count = parse_int_text("total_laid_off")
    return feed.select(
        trim_spaces("company").alias("company"),
        replace_literal("location", NON_US_MARKER).alias("location"),
        parse_date_text("date", MONTH_DAY_YEAR).alias("date"),
        F.when(count.isNotNull(), F.struct(F.col("date_added").alias("added"), count.alias("count"))).alias("latest"),
    ).dropna(subset=_EVENT)


def different_events(reports: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """One row per event, with the count reported last; of several at one instant the greatest."""
    keys = [ci("company", collation).alias("_c"), ci("location", collation).alias("_l"), "date"]
    merged = [F.min("company").alias("company"), F.min("location").alias("location"), F.max("latest").alias("latest")]
    return reports.groupBy(*keys).agg(*merged).select(*_EVENT, "latest")


def _monthly(changes: DataFrame) -> DataFrame:
    n = F.col("change")
    counted = F.when(F.col("latest").isNotNull(), n).otherwise(0)
    return changes.groupBy(year_month("date").alias("month")).agg(
        F.sum(n).alias("events"), F.sum(counted).alias("n_counts"), F.sum(F.coalesce(F.col("latest.count") * n, F.lit(0))).alias("total")
    )


def _taken(table: VersionedTable) -> int:
    """Number of the last batch that a table took in, or -1."""
    parts = table.current_parts()
    return int(parts[-1]["note"]) if parts else -1


def take_in(spark: SparkSession, base: str, reports: DataFrame, batch: int) -> None:
    """Add a batch of ``reported_events`` to both tables; a batch already taken in changes nothing."""
    events, months = VersionedTable(spark, f"{base}/events"), VersionedTable(spark, f"{base}/months")
    if _taken(events) < batch:
        new = cut_lineage(different_events(reports))
        if events.current_version() is None:
            events.publish(new.limit(0), note="-1")
        elif len(events.current_parts()) >= MOST_PARTS:
            events.publish(events.read(), note=str(_taken(events)))
        names = new.select("company").distinct()
        current = events.read()
        known = current.join(names.select(ci("company").alias("_t")).distinct(), ci(current["company"]) == F.col("_t"), "left_semi")
        events.publish(different_events(known.unionByName(new)), note=str(batch), groups=names)
    if _taken(months) < batch:
        changed = _monthly(events.changed_rows())
        stored = months.read()
        every = changed if stored is None else stored.unionByName(changed)
        sums = [F.sum(c).alias(c) for c in ("events", "n_counts", "total")]
        months.publish(every.groupBy("month").agg(*sums).where("events > 0"), note=str(batch))


def stream_monthly_totals(
    spark: SparkSession, source_dir: str, base: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in every file of the newer feed available now; return the months as they stand.

    Safe to call again after a stop or when new files arrive.
    """
    reader = spark.readStream.schema(FEED_B_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reports = reported_events(reader.parquet(source_dir))
    take = functools.partial(take_in, spark, base)
    query = reports.writeStream.foreachBatch(take).option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    months = VersionedTable(spark, f"{base}/months").read()
    months = spark.createDataFrame([], _MONTHS) if months is None else months
    return months.select("month", "events", F.when(F.col("n_counts") > 0, F.col("total")).alias("total_letgo"))
