"""Load jobs: build the stored tables from raw exports, register the views
over them, and report what was written.

Each job writes its tables in overwrite mode, so a rerun on the same inputs
replaces them with the same rows. Rejected export files and calendar events do
not stop a job; they are written, with their reason, to quarantine tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.plans import media
from termlens.plans.catalogs import fill_runtimes, latest_responses
from termlens.plans.model import ActivityModel
from termlens.schemas import LOCATION, LOCATION_BY_DAY
from termlens.session import fresh_dir, job_dir, path_key, shared_dir
from termlens.sinks import BUCKET, CATALOG_CSV, TableStore, completed_or_new, person_bucket, write_csv_catalog
from termlens.sources.files import FileInputs
from termlens.sources.parsed import ParsedExports, content_fingerprint
from termlens.sources.tables import Inputs, PersonInputs

JOBS = {"a": "academics", "l": "location", "f": "finances", "m": "media"}
JOB_ORDER = ("a", "l", "f", "m")


def parsed_model(store: TableStore, root: str, inputs: Inputs | None = None) -> ActivityModel:
    """The model of the inputs below ``root``, with exports parsed once into the store."""
    inputs = inputs or Inputs(store.spark, root)
    return ActivityModel(store.spark, root, inputs=inputs, parsed=ParsedExports(store, inputs["export_files"]))


def _quarantine_files(store: TableStore, m: ActivityModel) -> None:
    """Store the rejected files with their reasons, once for all loads of a model."""
    if store.path not in m.validated_for:
        store.write("rejected_files", m.verdicts.where(~F.col("accepted")))
        m.validated_for.add(store.path)


def _report(store: TableStore, names: list[str]) -> DataFrame:
    out = None
    for n in names:
        part = store.row_count(n).select(F.lit(n).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


#: The views over each load's tables. All but ``term_gpa`` also read the period calendar.
VIEWS = {
    "academics": ["term_gpa", "class_hours", "interview_counts"],
    "location": ["event_attendance", "term_attendance", "daily_places", "home_visits"],
    "finances": ["coffee_spend"],
    "media": ["media_consumption"],
}
#: Derived tables of the model that are stored under another name.
STORED_AS = {"important_locations": "places"}


def stored_model(store: TableStore, m: ActivityModel) -> ActivityModel:
    """The model with its stored tables in place of those parsed from exports."""
    out, unstored = (ActivityModel(m.spark, m.root, m.horizon_days, m.inputs) for _ in range(2))
    for job, names in UPSERT_TABLES.items():
        for name, parsed in unstored.tables_of(job).items():
            if store.complete(name):
                setattr(out, STORED_AS.get(name, name), store.read(name, parsed.schema))
    if store.complete("location"):
        out.pings = out.location.drop("name")
    return out


def register_views(store: TableStore, m: ActivityModel, job: str | None = None) -> None:
    """Register the views over the tables as they are stored now, under the same names as before.

    A view reads the files its tables had when it was registered, so this runs
    after every write: for the views of one ``job``, or for those of all jobs
    whose tables are stored. The academic tables are behind all of them.
    """
    stored = stored_model(store, m)
    for owner, names in VIEWS.items():
        if job in (None, "academics", owner) and all(map(store.complete, UPSERT_TABLES[owner])):
            for name in names:
                getattr(stored, name).createOrReplaceTempView(name)


def run_academics(store: TableStore, m: ActivityModel) -> list[str]:
    tables = m.tables_of("academics")
    for name, df in tables.items():
        store.write(name, df)
    store.write("rejected_events", m.calendar_events.where(F.col("reject_reason").isNotNull())
                .select("person_id", "file_id", "event_no", "summary", "reject_reason"))
    register_views(store, m, "academics")
    return list(tables)


def run_location(store: TableStore, m: ActivityModel) -> list[str]:
    store.write("location", m.location)
    store.write("important_locations", m.places)
    _refresh_days(store)
    register_views(store, m, "location")
    return ["location", "important_locations"]


def run_finances(store: TableStore, m: ActivityModel) -> list[str]:
    store.write("finances", m.finances)
    _quarantine_files(store, m)
    register_views(store, m, "finances")
    return ["finances"]


def known_runtimes(inputs: Inputs) -> DataFrame:
    """The runtime catalogues as one table, kept beside the media table built from them."""
    return (inputs["movie_runtimes"].select(F.lit("movie").alias("catalog"), F.col("title").alias("name"), "runtime")
            .unionByName(inputs["series_runtimes"].select(F.lit("series").alias("catalog"), F.col("series").alias("name"), "runtime")))


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def run_media(store: TableStore, m: ActivityModel) -> list[str]:
    store.write("media", m.media)
    store.write("media_runtimes", known_runtimes(m.inputs))
    _quarantine_files(store, m)
    register_views(store, m, "media")
    return ["media"]


RUNNERS = {"academics": run_academics, "location": run_location, "finances": run_finances,
           "media": run_media}


def write_pings_by_day_to(store: TableStore, loc: DataFrame, name: str = "location_by_day", dynamic: bool = False) -> None:
    """Store labelled pings partitioned by UTC day and clustered by time within it.

    Range partitioning on (day, datetime) gives each task a contiguous stretch
    of days, so files stay few and a busy day is split across tasks. ``dynamic``
    replaces only the days present in ``loc``.
    """
    with_day = loc.withColumn("day", F.to_date("datetime"))
    laid = with_day.repartitionByRange("day", "datetime").sortWithinPartitions("day", "datetime")
    store.write(name, laid, partition_by=["day"], dynamic=dynamic)


def _refresh_days(store: TableStore) -> None:
    """Bring the layout by day up to date with the location table, if there is one.

    Days are compared by the number of their rows and the sum of row hashes, which
    moves no rows, and only the files of days that differ are written again. A day
    that has no rows any more would keep its old files, so the whole is then written.
    """
    if not store.complete("location_by_day"):
        return
    shared_dir(store.spark)
    pings = store.read("location", LOCATION)
    day = F.to_date("datetime")
    now = _fingerprint(pings.withColumn("day", day), "day")
    before = _fingerprint(store.read("location_by_day", LOCATION_BY_DAY), "day")
    changed = (now.withColumn("side", F.lit(1)).unionByName(before.withColumn("side", F.lit(2)))
               .groupBy("day", "_n", "_h").agg(F.sum("side").alias("side")).where("side < 3")
               .groupBy("day").agg((F.min("side") == 2).alias("gone")).checkpoint())
    if not changed.where("gone").isEmpty():
        write_pings_by_day_to(store, pings)
    elif not changed.isEmpty():
        # one row for each calendar day
        touched = pings.join(F.broadcast(changed), day.eqNullSafe(changed["day"]), "left_semi")
        write_pings_by_day_to(store, touched, dynamic=True)


# Entry points taking (spark, root)
def load_academics(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_inputs(spark, root)
    return _report(store, run_academics(store, parsed_model(store, root)))


def load_location(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_inputs(spark, root)
    run_location(store, parsed_model(store, root))
    return store.read("location", LOCATION)


def load_finances(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_inputs(spark, root)
    run_finances(store, parsed_model(store, root))
    return store.read("finances")


def load_media(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_inputs(spark, root)
    run_media(store, parsed_model(store, root))
    return store.read("media")


def write_pings_by_day(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_inputs(spark, root)
    write_pings_by_day_to(store, ActivityModel(spark, root).location)
    return store.read("location_by_day", LOCATION_BY_DAY)


def parse_flags(flags) -> tuple[list[str], list[str]]:
    """Job codes to run in order, and the flags that name no job."""
    codes, invalid = [], []
    for f in flags:
        c = f.replace("-", "")
        (codes if c in JOBS else invalid).append(c if c in JOBS else f)
    return (codes if flags else list(JOB_ORDER)), invalid


def run_loads(spark: SparkSession, root: str, flags=(), store: TableStore | None = None) -> DataFrame:
    """Run the load jobs named by ``flags`` (``-a``, ``-l``, ``-f``, ``-m``) in
    order, all four when there are none; report every table each run wrote.
    Unknown flags are reported and skipped."""
    import logging

    store = store or TableStore.for_inputs(spark, root)
    codes, invalid = parse_flags(list(flags))
    for f in invalid:
        logging.getLogger("termlens").warning("invalid flag %r skipped", f)
    m = parsed_model(store, root)
    schema = "step int, job string, table_name string, row_count bigint"
    out = spark.createDataFrame([], schema)
    for step, code in enumerate(codes, start=1):
        job = JOBS[code]
        names = RUNNERS[job](store, m)
        counts = {n: store.read(n).count() for n in names}
        part = spark.createDataFrame(
            [(step, job, n, counts[n]) for n in names], schema)
        out = out.unionByName(part)
    return out


def store_parsed_exports(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Parse every distinct export once into stored tables, and list the files.

    One row per export file: the first file with the same kind and content, which
    stands for it, and the number of rows that the content gives. Later jobs read
    those rows, and a later run parses only contents that are new. Rejected files
    have no records; they are stored with their reason.
    """
    store = store or TableStore.for_inputs(spark, root)
    m = parsed_model(store, root)
    _quarantine_files(store, m)
    return m.parsed.files.select("file_id", "person_id", "kind", "parsed_file_id", "records")


def look_up_in_steps(store: TableStore, movies: DataFrame, lookups: DataFrame, steps: int) -> DataFrame:
    """(title, found) for the films without a runtime, looked up in ``steps`` parts.

    Each part is stored when it is done. After a stop, only the titles of the
    other parts are looked up; an unfinished part is left as it is and written
    to a new folder.
    """
    unknown = movies.where(F.col("runtime") == 0).select("title").distinct()
    paths = []
    for step in range(steps):
        path, done = completed_or_new(store, f"found_runtimes_{step}_of_{steps}")
        if not done:
            titles = unknown.where(F.pmod(F.xxhash64("title"), F.lit(steps)) == step)
            latest_responses(lookups.join(titles, "title", "left_semi")).write.parquet(path)
        paths.append(path)
    return store.spark.read.schema("title string, found int").parquet(*paths)


def maintain_runtime_catalogs(spark: SparkSession, root: str, out: str | None = None, steps: int = 4) -> DataFrame:
    """Refresh both catalogues from the viewing pages, fill unknown film runtimes
    from the recorded lookups and write both as header CSV to new folders.

    A run writes into ``out``, by default a folder that belongs to the content of
    these inputs. A catalogue already completely written there is reused. Titles are
    looked up in ``steps`` parts, and a restart after a stop looks up only those of
    unfinished parts. An unfinished write is left in place, and a new one goes to
    the next attempt folder.
    """
    m = ActivityModel(spark, root)
    inputs = m.inputs
    if out is None:
        read = [inputs["export_files"].where("kind = 'viewing_page'"), inputs["series_runtimes"],
                inputs["movie_runtimes"], inputs["title_lookups"]]
        out = job_dir(spark, "catalogs", path_key(" ".join(map(content_fingerprint, read))))
    store = TableStore(spark, out)
    series_path, series_done = completed_or_new(store, "series_runtimes")
    if not series_done:
        write_csv_catalog(m.series_catalog, series_path)
    movies_path, movies_done = completed_or_new(store, "movie_runtimes")
    if not movies_done:
        shared_dir(spark)
        movies = m.movie_catalog.checkpoint()  # every part of the lookups reads it
        write_csv_catalog(fill_runtimes(movies, look_up_in_steps(store, movies, inputs["title_lookups"], steps)), movies_path)
    s = spark.read.schema("series string, runtime int").options(**CATALOG_CSV).csv(series_path)
    f = spark.read.schema("title string, runtime int").options(**CATALOG_CSV).csv(movies_path)
    return (s.select(F.lit("series").alias("catalog"), F.col("series").alias("name"), "runtime")
            .unionByName(f.select(F.lit("movie").alias("catalog"), F.col("title").alias("name"),
                                  "runtime")))


# Incremental update of the stored tables
UPSERT_TABLES = {
    "academics": ["schedule", "important_dates", "transcript", "email"],
    "location": ["location", "important_locations"],
    "finances": ["finances"],
    "media": ["media"],
}


def _fingerprint(df: DataFrame, key: str = "person_id") -> DataFrame:
    """Per person, or other key: row count and the sum of row hashes, so any added, removed or
    edited row changes it; computed with partial aggregation, no row shuffle."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                       F.sum(h.cast("decimal(38,0)")).alias("_h"))


def changed_people(spark: SparkSession, root: str, since, store: TableStore) -> DataFrame:
    """People with an export uploaded after ``since``, or whose periods,
    transcript, geofences or pings differ from what the store holds."""
    full = ActivityModel(spark, root)
    recent = full.inputs["export_files"].where(F.col("exported_at") > F.lit(since).cast("timestamp_ntz")).select(
        "person_id")
    parts = [recent]
    pairs = [("important_dates", full.important_dates), ("transcript", full.transcript),
             ("important_locations", full.places),
             ("location", full.pings)]
    for name, fresh in pairs:
        if not store.exists(name):
            parts.append(fresh.select("person_id"))
            continue
        stored = store.read(name).select(*fresh.columns)
        a, b = _fingerprint(fresh), _fingerprint(stored)
        diff = a.alias("a").join(b.alias("b"), "person_id", "full_outer").where(
            ~F.col("a._n").eqNullSafe(F.col("b._n")) | ~F.col("a._h").eqNullSafe(F.col("b._h")))
        parts.append(diff.select("person_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("person_id").isNotNull()).distinct()


def _replace_buckets(store: TableStore, name: str, rows: DataFrame, touched: DataFrame) -> None:
    """Put ``rows``, already computed, in place of the stored rows of the touched person buckets."""
    rows = rows.withColumn(BUCKET, person_bucket(F.col("person_id"))).hint("rebalance", BUCKET)
    store.replace_partitions(name, rows, touched, BUCKET, store.read(name, with_bucket=True))


def upsert_person_exports(spark: SparkSession, root: str, since="1970-01-01 00:00:00",
                          store: TableStore | None = None) -> DataFrame:
    """Replace only the changed people's rows in every stored table.

    Each table keeps the rows of unchanged people and gets, for each changed
    person, the rows a full rebuild gives that person; catalogue-only media
    rows (no person) are recomputed. Only the person buckets of changed people
    are rewritten: their new content is checkpointed to the shared folder and
    then replaces those bucket folders. A table whose new content would leave a
    touched bucket empty is rewritten whole, so no stale bucket survives. A
    table that isn't stored yet is built from the inputs of all people.
    Returns one row per stored table and changed person with the rows now stored.
    """

    store = store or TableStore.for_inputs(spark, root)
    shared_dir(spark)
    people = changed_people(spark, root, since, store).checkpoint()
    whole_model = parsed_model(store, root)
    rebuilt = ActivityModel(spark, root, inputs=PersonInputs(spark, root, people), parsed=whole_model.parsed.of(people))
    # New runtimes concern people whose exports didn't change, so the media table is then built anew.
    stale_media = not store.exists("media_runtimes") or not _same_rows(
        store.read("media_runtimes"), known_runtimes(whole_model.inputs))
    buckets = people.select(person_bucket(F.col("person_id")).alias(BUCKET)).distinct()
    inputs = Inputs(spark, root)
    report = None
    for job, names in UPSERT_TABLES.items():
        fresh = rebuilt.tables_of(job)
        for name in names:
            new_rows = fresh[name]
            current = store.exists(name) and not (name == "media" and stale_media)
            if current and BUCKET in store.read(name, with_bucket=True).columns:
                old = store.read(name, with_bucket=True)
                kept = (old.join(buckets, BUCKET, "left_semi")
                        .join(people, "person_id", "left_anti").drop(BUCKET))
                if name == "media":
                    # Catalogue-only rows depend on everyone's viewings: drop the
                    # ones built from the changed people alone and recompute them.
                    new_rows = new_rows.where(F.col("person_id").isNotNull())
                    kept = kept.where(F.col("person_id").isNotNull())
                    others = old.where(F.col("person_id").isNotNull()).drop(BUCKET)
                    everyone = others.join(people, "person_id", "left_anti").unionByName(new_rows)
                    new_rows = new_rows.unionByName(media.catalog_only(
                        everyone, inputs["movie_runtimes"], inputs["series_runtimes"]))
                staged = kept.select(*new_rows.columns).unionByName(new_rows).checkpoint()
                touched = buckets.unionByName(
                    spark.range(1).select(F.lit(None).cast("bigint").alias(BUCKET))
                ) if name == "media" else buckets
                _replace_buckets(store, name, staged, touched)
            else:
                store.write(name, whole_model.tables_of(job)[name])
            counts = (store.read(name).join(people, "person_id", "left_semi")
                      .groupBy("person_id").agg(F.count(F.lit(1)).alias("_c")))
            part = people.join(counts, "person_id", "left").select(
                F.lit(name).alias("table_name"), "person_id",
                F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias("row_count"))
            report = part if report is None else report.unionByName(part)
    store.write("media_runtimes", known_runtimes(whole_model.inputs))
    _refresh_days(store)
    register_views(store, whole_model)
    return report


def erase_people(spark: SparkSession, root: str, person_ids: list[int] | None = None,
                 store: TableStore | None = None) -> DataFrame:
    """Remove people from every stored table, as if they had never been loaded.

    By default it removes the person with the smallest id among the export files,
    from a store that it fills first. Only the files of these people's buckets are
    read and written again, so no stored file keeps a row of theirs. Parsed exports
    go too, unless someone else has uploaded the same content. A catalogue
    entry that nobody else has watched becomes a media row without a person.
    Returns one row per table: the rows removed, and those it has now. Unknown
    people, and those removed before, remove nothing.
    """
    if store is None:
        store = TableStore(spark, fresh_dir(spark, "store"))
        run_loads(spark, root, store=store)
    m = ActivityModel(spark, root)
    if person_ids is None:
        person_ids = [m.inputs["export_files"].agg(F.min("person_id")).first()[0]]
    theirs = F.coalesce(F.col("person_id").isin(person_ids), F.lit(False))
    tables = [name for names in UPSERT_TABLES.values() for name in names]
    counts = []
    for name in [*tables, "rejected_files", "rejected_events", "parsed_files"]:
        if not store.complete(name):
            continue
        old = store.read(name, with_bucket=True)
        removed = old.where(theirs).count()
        if removed:
            touched = old.where(theirs).select(BUCKET).distinct()
            left = old.where(~theirs).join(F.broadcast(touched), BUCKET, "left_semi").drop(BUCKET)
            if name == "media":
                everyone = old.where(~theirs & F.col("person_id").isNotNull()).drop(BUCKET)
                left = left.unionByName(media.catalog_only(everyone, m.inputs["movie_runtimes"], m.inputs["series_runtimes"]))
                touched = touched.unionByName(spark.range(1).select(F.lit(None).cast("bigint").alias(BUCKET)))
            _replace_buckets(store, name, left.checkpoint(), touched.checkpoint())
        if name in tables:
            counts.append((name, removed, store.read(name).count()))
        elif name == "parsed_files" and removed:
            ParsedExports(store, m.inputs["export_files"]).forget_unused()
    _refresh_days(store)
    register_views(store, m)
    return spark.createDataFrame(counts, "table_name string, removed bigint, kept bigint")


def apply_refreshed_runtimes(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Load everything, refresh the runtime catalogues, and load the media table again with them.

    The result is what the view ``media_consumption`` answers afterwards. It keeps
    its name, as all views do, so its users see the new hours without a change.
    """
    store = store or TableStore(spark, fresh_dir(spark, "store"))
    run_loads(spark, root, store=store)
    known = maintain_runtime_catalogs(spark, root)
    movies, series = (known.where(F.col("catalog") == kind) for kind in ("movie", "series"))
    inputs = Inputs(spark, root).replacing(movie_runtimes=movies.select(F.col("name").alias("title"), "runtime"),
                                           series_runtimes=series.select(F.col("name").alias("series"), "runtime"))
    run_media(store, parsed_model(store, root, inputs))
    return spark.table("media_consumption")


def profile_from_files(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """The term profile of everyone with raw files below ``folder``, laid out as ``FileInputs`` reads them.

    The files are parsed once, into the stored tables of all four loads, and the
    profile is computed from those tables.
    """
    store = store or TableStore(spark, fresh_dir(spark, "store"))
    m = parsed_model(store, folder, FileInputs(spark, folder))
    for job in UPSERT_TABLES:
        RUNNERS[job](store, m)
    return stored_model(store, m).term_profile
