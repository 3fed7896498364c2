"""Audits of the inputs and of what the star build does with them.

These expose what the star silently does: entries the exact-text join
drops, allocations whose keys end up null, ids that are not unique, dates
the calendar cannot join, and spelling variants of one person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import iso_date, mdy_date, week_start
from starloom.functions.keys import surrogate_key
from starloom.functions.recode import yes_no
from starloom.functions.text import fold_name
from starloom.operators.calendar import DEFAULT_END, DEFAULT_START
from starloom.operators.dedup import one_per_id, repeated_ids
from starloom.operators.dimensions import build_dimension, lookup_key
from starloom.operators.facts import JOIN_KEYS, build_fact
from starloom.plans.reports import dated_entries, entries_once, hours_sum
from starloom.runtime import bounded_broadcast
from starloom.sources import tables


def _valid_windows(allocations: DataFrame, *extra: str) -> DataFrame:
    a = allocations.select(*JOIN_KEYS, *extra, iso_date("start_date").alias("start"),
                           iso_date("end_date").alias("end"))
    return a.where(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("start") <= F.col("end")))


def entries_outside_allocation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched entries dated outside every matching allocation's planned dates.

    Each entry meets only the few windows of its own (client, project,
    name); the minimum distance over them is zero when the entry lies in
    any window.  Copies of an entry give identical pairs, so the minimum
    needs no deduplication first.
    """
    windows = _valid_windows(tables.allocations(spark, data_dir)).select(*JOIN_KEYS, "start", "end").distinct()
    windows, _ = bounded_broadcast(windows)
    e = tables.time_entries(spark, data_dir).select("entry_id", *JOIN_KEYS, iso_date("date").alias("date"))
    e = e.where(F.col("date").isNotNull())
    pairs = e.join(windows, list(JOIN_KEYS), "inner")
    distance = F.when(F.col("date") < F.col("start"), F.datediff("start", "date")).when(
        F.col("date") > F.col("end"), F.datediff("date", "end")
    ).otherwise(F.lit(0))
    per_entry = pairs.groupBy("entry_id", "date").agg(F.min(distance).cast("int").alias("days_outside"))
    return per_entry.where(F.col("days_outside") > 0)


def allocation_overlaps(spark: SparkSession, data_dir: str, bucket_days: int = 28) -> DataFrame:
    """Pairs of one person's allocations whose planned date ranges overlap.

    A range join, not a pairwise comparison: each allocation is listed in
    the fixed-width time buckets its range touches, and candidates are only
    allocations of the same person sharing a bucket.  A pair is kept in the
    single bucket where its overlap begins, so it is emitted once.  Work is
    proportional to the overlapping pairs (plus bucket neighbours), not to
    the square of a person's allocation count.
    """
    a = one_per_id(tables.allocations(spark, data_dir), "allocation_id",
                   ["client", "project", "name", "start_date", "end_date"])
    a = a.select("allocation_id", "client", "project", "name",
                 iso_date("start_date").alias("start"), iso_date("end_date").alias("end"))
    a = a.where(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("start") <= F.col("end")))
    bucket = F.explode(F.sequence(F.floor(F.unix_date("start") / bucket_days).cast("long"),
                                  F.floor(F.unix_date("end") / bucket_days).cast("long")))
    listed = a.select("*", bucket.alias("bucket"))
    l, r = listed.alias("l"), listed.alias("r")
    cand = l.join(
        r,
        (F.col("l.name") == F.col("r.name")) & (F.col("l.bucket") == F.col("r.bucket"))
        & (F.col("l.allocation_id") < F.col("r.allocation_id"))
        & (F.col("l.start") <= F.col("r.end")) & (F.col("r.start") <= F.col("l.end")),
    )
    overlap_start = F.greatest(F.col("l.start"), F.col("r.start"))
    overlap_end = F.least(F.col("l.end"), F.col("r.end"))
    first_bucket = F.floor(F.unix_date(overlap_start) / bucket_days).cast("long")
    cand = cand.where(F.col("l.bucket") == first_bucket)
    same = (F.col("l.client") == F.col("r.client")) & (F.col("l.project") == F.col("r.project"))
    return cand.select(
        F.col("l.allocation_id").alias("allocation_id_a"),
        F.col("r.allocation_id").alias("allocation_id_b"),
        F.col("l.name").alias("name"),
        (F.datediff(overlap_end, overlap_start) + 1).cast("int").alias("overlap_days"),
        F.coalesce(same, F.lit(False)).alias("same_project"),
    )


def work_tracking_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact ids shared by several fact rows, since the id omits hours, note and billable."""
    fact = build_fact(tables.allocations(spark, data_dir), tables.time_entries(spark, data_dir))
    agg = fact.where(F.col("work_tracking_id").isNotNull()).groupBy("work_tracking_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("hours_logged").alias("hours")
    )
    return agg.where(F.col("fact_rows") >= 2)


def fact_dates_outside_calendar(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Entry date texts of matched pairs the calendar cannot join.

    Both sides are counted per join key before joining, so the pair count
    is a product of two counts, not a materialized many-to-many join.
    """
    keys = list(JOIN_KEYS)
    a = tables.allocations(spark, data_dir).groupBy(*keys).agg(F.count(F.lit(1)).alias("a_rows"))
    e = tables.time_entries(spark, data_dir).groupBy(*keys, F.col("date").alias("date_text")).agg(
        F.count(F.lit(1)).alias("e_rows")
    )
    d = iso_date("date_text")
    problem = F.when(d.isNull(), "invalid").when(
        (d < F.lit(start).cast("date")) | (d > F.lit(end).cast("date")), "outside_calendar"
    )
    e = e.withColumn("problem", problem).where(F.col("problem").isNotNull())
    pairs = e.join(a, keys, "inner")
    return pairs.groupBy("date_text", "problem").agg(
        F.sum(F.col("a_rows") * F.col("e_rows")).cast("long").alias("fact_rows")
    )


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person names that differ only in case, spacing or Unicode form.

    Names are counted per exact spelling first; normalization (a pandas UDF)
    then runs once per distinct spelling.
    """
    a = tables.allocations(spark, data_dir).where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("alloc_rows")
    )
    e = tables.time_entries(spark, data_dir).where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("entry_rows")
    )
    names = a.join(e, "name", "full").select(
        "name",
        F.coalesce("alloc_rows", F.lit(0)).alias("alloc_rows"),
        F.coalesce("entry_rows", F.lit(0)).alias("entry_rows"),
    ).withColumn("norm_name", fold_name("name"))
    best = Window.partitionBy("norm_name").orderBy(F.col("alloc_rows").desc(), F.col("name").asc())
    names = names.withColumn(
        "canonical", F.when(F.col("alloc_rows") > 0, F.first("name").over(best))
    )
    names = names.withColumn("canonical", F.max("canonical").over(Window.partitionBy("norm_name")))
    off = F.col("canonical").isNull() | (F.col("name") != F.col("canonical"))
    agg = names.groupBy("norm_name").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_list("name")).alias("spellings"),
        F.sum(F.when(off, F.col("entry_rows")).otherwise(F.lit(0))).cast("long").alias("entries"),
    )
    return agg.where(F.col("variants") >= 2)


def repeated_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids exported more than once in the allocation, entry and change tables, with their copies."""
    parts = [
        ("allocations", "allocation_id"),
        ("time_entries", "entry_id"),
        ("entry_updates", "change_id"),
    ]
    out = None
    for table, id_col in parts:
        r = repeated_ids(tables.read_table(spark, data_dir, table).select(id_col), id_col)
        r = r.select(F.lit(table).alias("table_name"), "id", "copies")
        out = r if out is None else out.unionByName(r)
    return out


def time_entries_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each time entry once, columns unchanged."""
    return one_per_id(tables.time_entries(spark, data_dir), "entry_id")


def recode_billable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported billable text with its boolean reading and frequency."""
    e = tables.time_entries(spark, data_dir).groupBy(F.col("billable").alias("billable_text")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return e.select("billable_text", yes_no("billable_text").alias("billable"), "rows")


def parse_entry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct date text with its strict ISO reading, its month/day/year reading and frequency."""
    e = tables.time_entries(spark, data_dir).groupBy(F.col("date").alias("date_text")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return e.select(
        "date_text", iso_date("date_text").alias("iso_date"), mdy_date("date_text").alias("mdy_date"), "rows"
    )


def note_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key of every distinct note text; the whole text is hashed, however long."""
    notes = tables.time_entries(spark, data_dir).select("note").where(F.col("note").isNotNull()).distinct()
    return notes.select("note", surrogate_key("note").alias("note_key"))


_BLANK = r"^[ \t\r\n]*$"


def _profile(df: DataFrame, table_name: str) -> DataFrame:
    """rows, nulls, blanks and distinct non-null values for every column, in one job."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.rlike(_BLANK)).alias(f"{f.name}__blanks"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{f.name}__blanks"))
        aggs.append(F.count_distinct(c).alias(f"{f.name}__distinct"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"`{f.name}__nulls`").alias("nulls"),
            F.col(f"`{f.name}__blanks`").alias("blanks"),
            F.col(f"`{f.name}__distinct`").alias("distinct_values"),
        )
        for f in df.schema.fields
    ])
    long = wide.select(F.col("__rows").alias("rows"), F.inline(rows))
    return long.select(
        F.lit(table_name).alias("table_name"), "column_name", "rows",
        F.col("nulls").cast("long").alias("nulls"), F.col("blanks").cast("long").alias("blanks"),
        F.col("distinct_values").cast("long").alias("distinct_values"),
    )


def input_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, blanks and distinct values per column of both source tables."""
    a = spark.read.parquet(tables.table_path(data_dir, "allocations"))
    e = spark.read.parquet(tables.table_path(data_dir, "time_entries"))
    return _profile(a, "allocations").unionByName(_profile(e, "time_entries"))


# Columns and types the star build needs from each source.
REQUIRED_INPUT_COLUMNS = {
    "allocations": [
        ("client", "string"), ("project", "string"), ("role", "string"), ("name", "string"),
        ("task", "string"), ("start_date", "string"), ("end_date", "string"),
        ("estimated_hours", "double"),
    ],
    "time_entries": [
        ("client", "string"), ("project", "string"), ("name", "string"), ("task", "string"),
        ("date", "string"), ("hours", "double"), ("note", "string"), ("billable", "string"),
    ],
}

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


def schema_conformance(df: DataFrame, table_name: str, required: list[tuple[str, str]]) -> DataFrame:
    """One row per required column: present, actual type and whether it conforms.

    Names match exactly; extra columns and order are ignored; an integer
    type also passes where a double is required.  Reads only the schema.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for name, want in required:
        got = actual.get(name)
        ok = got is not None and (got == want or (want == "double" and got in _INTEGER_TYPES))
        rows.append((table_name, name, got is not None, got, ok))
    schema = "table_name string, column_name string, present boolean, actual_type string, ok boolean"
    return df.sparkSession.createDataFrame(rows, schema)


def input_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether both source tables carry the columns and types the star build needs."""
    out = None
    for table, required in REQUIRED_INPUT_COLUMNS.items():
        df = spark.read.parquet(tables.table_path(data_dir, table))
        part = schema_conformance(df, table, required)
        out = part if out is None else out.unionByName(part)
    return out


def dimension_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry's person resolved through the person dimension; misses give null."""
    dim = build_dimension(tables.allocations(spark, data_dir), "name")
    e = entries_once(spark, data_dir, "name")
    return lookup_key(e, "name", dim, "person_name", "person_id").select("entry_id", "person_id")


def planned_days(allocations: DataFrame) -> DataFrame:
    """Each valid allocation's estimate spread evenly over its Monday-to-Friday days."""
    a = one_per_id(allocations, "allocation_id", ["name", "start_date", "end_date", "estimated_hours"])
    a = a.select("allocation_id", "name", "estimated_hours",
                 iso_date("start_date").alias("start"), iso_date("end_date").alias("end"))
    a = a.where(F.col("start").isNotNull() & F.col("end").isNotNull()
                & (F.col("start") <= F.col("end")) & F.col("estimated_hours").isNotNull())
    # Weekdays are listed per allocation row, so no shuffle is needed.
    weekdays = F.filter(F.sequence("start", "end"), lambda d: F.weekday(d) < 5)
    a = a.select("allocation_id", "name", "estimated_hours", weekdays.alias("days")).where(F.size("days") > 0)
    share = F.col("estimated_hours") / F.size("days")
    return a.select("allocation_id", F.explode("days").alias("date"), "name", share.alias("planned_hours"))


def planned_hours_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid allocation's estimate spread evenly over its weekdays."""
    return planned_days(tables.allocations(spark, data_dir))


def planned_vs_logged_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned (weekday-spread) against logged hours per person and ISO week."""
    planned = planned_days(tables.allocations(spark, data_dir)).groupBy(
        "name", week_start("date").alias("week_start")
    ).agg(F.sum("planned_hours").alias("planned_hours"))
    logged = dated_entries(spark, data_dir, "name", "hours").groupBy(
        "name", week_start("day").alias("week_start")
    ).agg(F.sum("hours").alias("logged_hours"))
    j = planned.join(logged, ["name", "week_start"], "full")
    p = F.coalesce(F.col("planned_hours"), F.lit(0.0))
    lg = F.coalesce(F.col("logged_hours"), F.lit(0.0))
    return j.select("name", "week_start", p.alias("planned_hours"), lg.alias("logged_hours"), (lg - p).alias("gap"))


def person_allocation_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and day: allocations active, planned and logged hours, and flags.

    An allocation is active from its start to its end date, weekends included,
    whether or not it has an estimate; its planned hours lie on weekdays (see
    ``planned_days``).  Logged days come from entries (one per entry) with a
    valid date.  Both sides are aggregated per (name, date) before a full outer
    join.  ``idle``: hours planned for the day but nothing logged;
    ``double_booked``: two or more allocations active; ``unplanned``: time
    logged on a day without any allocation.
    """
    allocations = tables.allocations(spark, data_dir)
    spans = one_per_id(allocations, "allocation_id", ["name", "start_date", "end_date"]).select(
        "name", iso_date("start_date").alias("start"), iso_date("end_date").alias("end")).where("start <= end")
    active = spans.select("name", F.explode(F.sequence("start", "end")).alias("date"), F.lit(1).alias("active"),
                          F.lit(None).cast("double").alias("planned_hours"))
    planned = active.unionByName(planned_days(allocations).select("name", "date", F.lit(0).alias("active"), "planned_hours"))
    planned = planned.groupBy("name", "date").agg(
        F.sum("active").alias("allocations"), F.sum("planned_hours").alias("planned_hours"))
    logged = dated_entries(spark, data_dir, "name", "hours").groupBy("name", F.col("day").alias("date")).agg(
        hours_sum("hours").alias("logged_hours"), F.count(F.lit(1)).alias("entries")
    )
    j = planned.join(logged, ["name", "date"], "full")
    allocs = F.coalesce(F.col("allocations"), F.lit(0)).cast("long")
    entries = F.coalesce(F.col("entries"), F.lit(0)).cast("long")
    return j.select(
        "name", "date", allocs.alias("allocations"),
        F.coalesce(F.col("planned_hours"), F.lit(0.0)).alias("planned_hours"),
        F.coalesce(F.col("logged_hours"), F.lit(0.0)).alias("logged_hours"),
        entries.alias("entries"),
        (F.col("planned_hours").isNotNull() & (entries == 0)).alias("idle"),
        (allocs >= 2).alias("double_booked"),
        ((allocs == 0) & (entries > 0)).alias("unplanned"),
    )
