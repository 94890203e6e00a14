"""Jobs over the event documents, run against a folder of tables.

Each job takes ``(spark, folder)``: ``folder`` holds the tables as
``<name>.parquet``.  Jobs that write do so under the session's shared folder
(see :mod:`tidemark.session`) and return what they stored, read back.
Constants ending in ``_SQL`` state the same results in plain SQL over the
tables by name; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.asof import as_of
from tidemark.operators.audits import enrichment_fanout as fanout
from tidemark.operators.audits import unmatched_events as unmatched
from tidemark.operators.funnel import funnel, steps_reached
from tidemark.operators.partitioning import spread
from tidemark.operators.projections import assign_ids, drop_columns, project
from tidemark.operators.ranking import kth_largest, sliding_max, top_k
from tidemark.operators.retention import retention
from tidemark.operators.sessions import sessions
from tidemark.plans.loads import (
    brand_codes,
    enrich_events,
    run_enrich_events,
    run_warehouse_load,
    synthesize_events,
)
from tidemark.plans.numbering import NumberedRows
from tidemark.plans.refresh import start_refresh
from tidemark.plans.segments import SegmentedTable
from tidemark.schemas import (
    ACCOUNT_DOC_SCHEMA,
    ACTION_COLUMNS,
    BEHAVIOUR_COLUMNS,
    BEHAVIOUR_FIELDS,
    DEVICE_SOURCE_SCHEMA,
    DICTIONARY_SCHEMA,
    ENRICH_ATTRIBUTES,
    EVENT_COLUMNS,
    EVENT_FIELDS,
    EVENT_SCHEMA,
    LEGACY_ACTION_COLUMNS,
    LEGACY_ACTION_FIELDS,
    LEGACY_DOC_SCHEMA,
    struct,
)
from tidemark.session import scratch_path, unique_name
from tidemark.sources.documents import DocumentStore
from tidemark.sources.files import export_parquet, read_parquet
from tidemark.sources.folder import TableFolder
from tidemark.sources.warehouse import append_by_position, create_empty_table, replace_table

# Parameters of the statistics jobs.
SLIDING_WINDOW = 2
KTH = 3
TOP_K = 3
# Test-data synthesis: the target day and the province shift.
SYNTH_DAY = 1
SYNTH_PROVINCE_DELTA = 2

_ATTR_TYPES = {f.name: f.dataType for f in ACCOUNT_DOC_SCHEMA.fields}
WIDE_FIELDS = EVENT_FIELDS + [(a, _ATTR_TYPES[a]) for a in ENRICH_ATTRIBUTES]
WIDE_COLUMNS = [n for n, _ in WIDE_FIELDS]
WIDE_SCHEMA = struct(WIDE_FIELDS)


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).read("event_docs", EVENT_SCHEMA)


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).read("account_docs", ACCOUNT_DOC_SCHEMA)


# ---------------------------------------------------------------- enrichment

ENRICHED_EVENTS_SQL = (
    "SELECT {ev}, {attrs} FROM event_docs e LEFT JOIN account_docs p"
    ' ON e."offset" = p."offset"'
).format(
    ev=", ".join(f'e."{c}"' for c in EVENT_COLUMNS),
    attrs=", ".join(f'p."{a}"' for a in ENRICH_ATTRIBUTES),
)


def enrich_event_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide event collection and return what it holds.

    Events are left-joined on the device offset to the 15 enrichment
    attributes of the profile documents and appended to a JSON Lines
    collection, which is read back with its declared schema.
    """
    tables = DocumentStore(spark, root=folder, fmt="parquet")
    store = DocumentStore(spark, root=scratch_path(spark, "documents"), fmt="json")
    run_enrich_events(
        tables, "account_docs.parquet", "event_docs.parquet", "wide_events", target_store=store
    )
    return store.read("wide_events", WIDE_SCHEMA)


def export_enriched_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich events and write the wide rows to a new Parquet folder."""
    path = scratch_path(spark, "enriched")
    export_parquet(enrich_events(_events(spark, folder), _profiles(spark, folder)), path)
    return read_parquet(spark, path, WIDE_SCHEMA)


# What an event gets from its device's profile at that time.
STATE_COLUMNS = [
    "sourceid", "process_time", "brandid", "browserid", "channelid", "mobileid", "osid", "pixelid",
    "platformid",
]
STATE_SCHEMA = struct(EVENT_FIELDS + [(f.name, f.dataType) for f in DEVICE_SOURCE_SCHEMA if f.name in STATE_COLUMNS])

AS_OF_EVENTS_SQL = """
WITH e AS (SELECT *, row_number() OVER () AS n FROM event_docs),
m AS (
  SELECT DISTINCT e.n, {state}, RANK() OVER (PARTITION BY e.n ORDER BY c.process_time DESC) AS place
  FROM e JOIN device_changes c ON c.productid = e.productid
   AND c.deviceproductoffset = e."offset" AND c.process_time <= e.starttime
)
SELECT {event}, {taken} FROM e LEFT JOIN m ON m.n = e.n AND m.place = 1
""".format(
    state=", ".join(f"c.{c}" for c in STATE_COLUMNS),
    taken=", ".join(f"m.{c}" for c in STATE_COLUMNS),
    event=", ".join(f'e."{c}"' for c in EVENT_COLUMNS),
)


def enrich_events_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Add to every event its device's profile as it stood when the event
    began, append the rows to a collection and return what it holds."""
    changes = TableFolder(spark, folder).read("device_changes", DEVICE_SOURCE_SCHEMA)
    changes = changes.select("productid", F.col("deviceproductoffset").alias("offset"), *STATE_COLUMNS)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = as_of(
        _events(spark, folder), changes, ["productid", "offset"], "starttime", "process_time",
        STATE_COLUMNS, tasks,
    )
    store = DocumentStore(spark, root=scratch_path(spark, "documents"), fmt="json")
    store.append(project(rows, STATE_SCHEMA.fieldNames()), "events_as_of")
    return project(store.read("events_as_of", STATE_SCHEMA), EVENT_COLUMNS + STATE_COLUMNS)


def _arrival_loads(events: DataFrame) -> tuple[Column, list[int]]:
    """The number of each event's daily load and the events of each load, by
    arrival day; events without arrival time are the last load."""
    day = business_day("updatetime")
    loads = events.groupBy(day.alias("day")).count().orderBy(F.col("day").asc_nulls_last()).collect()
    days = F.array(*[F.lit(row["day"]) for row in loads if row["day"] is not None]).cast("array<bigint>")
    number = F.when(day.isNull(), F.size(days)).otherwise(F.array_position(days, day.cast("long")) - 1)
    return number, [row["count"] for row in loads]


def load_events_by_arrival_day(spark: SparkSession, folder: str) -> DataFrame:
    """Load the events one arrival day at a time into a table that merges small
    loads; returns its segments."""
    events = _events(spark, folder)
    number, sizes = _arrival_loads(events)
    table = SegmentedTable(spark, scratch_path(spark, "event_loads"), events.schema)
    table.load_backlog(events, number, sizes)
    rows = [(s.first_load, s.last_load, s.level, s.n_rows) for s in table.segments()]
    return spark.createDataFrame(rows, "first_load long, last_load long, level int, n_rows long")


def index_daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Give every event a permanent number, each arrival day's above those of
    the days before it."""
    events = _events(spark, folder)
    number, _ = _arrival_loads(events)
    numbered = NumberedRows(spark, scratch_path(spark, "numbered_events"), events.schema)
    numbered.add(events, number)
    return numbered.read()


SESSION_GAP_MS = 30 * 60_000

SESSIONS_SQL = f"""
WITH e AS (
  SELECT productid, "offset", starttime, starttime - LAG(starttime) OVER device AS pause
  FROM (SELECT DISTINCT * FROM event_docs)
  WHERE productid IS NOT NULL AND "offset" IS NOT NULL AND starttime IS NOT NULL
  WINDOW device AS (PARTITION BY productid, "offset" ORDER BY starttime)
), s AS (
  SELECT *, SUM(CASE WHEN pause <= {SESSION_GAP_MS} THEN 0 ELSE 1 END) OVER (
    PARTITION BY productid, "offset" ORDER BY starttime) AS session FROM e
)
SELECT productid, "offset", MIN(starttime) AS sessionstarttime,
       MAX(starttime) - MIN(starttime) AS sessionduration, COUNT(*) AS n_events
FROM s GROUP BY productid, "offset", session
"""


def build_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each device's events into sessions with pauses of up to 30 minutes."""
    found = sessions(_events(spark, folder), ["productid", "offset"], "starttime", SESSION_GAP_MS)
    return found.select(
        "productid", "offset", F.col("started").alias("sessionstarttime"),
        (F.col("ended") - F.col("started")).alias("sessionduration"), "n_events",
    )


FUNNEL_STEPS = ["app_launch", "add_to_cart", "checkout", "pay_success"]
FUNNEL_WINDOW_MS = 14 * 86_400_000

CONVERSION_FUNNEL_SQL = f"""
WITH e AS (
  SELECT DISTINCT productid, "offset" AS device, starttime AS t,
         lower(trim(event, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS step
  FROM event_docs WHERE productid IS NOT NULL AND "offset" IS NOT NULL AND starttime IS NOT NULL
), s1 AS (SELECT productid, device, t, t AS t1 FROM e WHERE step = '{FUNNEL_STEPS[0]}'
), s2 AS (SELECT DISTINCT e.productid, e.device, e.t, t1 FROM e JOIN s1 USING (productid, device)
  WHERE step = '{FUNNEL_STEPS[1]}' AND e.t > s1.t AND e.t - t1 <= {FUNNEL_WINDOW_MS}
), s3 AS (SELECT DISTINCT e.productid, e.device, e.t, t1 FROM e JOIN s2 USING (productid, device)
  WHERE step = '{FUNNEL_STEPS[2]}' AND e.t > s2.t AND e.t - t1 <= {FUNNEL_WINDOW_MS}
), s4 AS (SELECT DISTINCT e.productid, e.device, e.t, t1 FROM e JOIN s3 USING (productid, device)
  WHERE step = '{FUNNEL_STEPS[3]}' AND e.t > s3.t AND e.t - t1 <= {FUNNEL_WINDOW_MS}
), reached AS (
  SELECT 1 AS step_no, productid, device FROM s1 UNION SELECT 2, productid, device FROM s2
  UNION SELECT 3, productid, device FROM s3 UNION SELECT 4, productid, device FROM s4
), steps AS (SELECT unnest({FUNNEL_STEPS}) AS step, unnest([1, 2, 3, 4]) AS step_no)
SELECT p.productid, s.step_no, s.step, COUNT(r.device) AS n_devices,
       COUNT(r.device) / p.launched AS rate
FROM (SELECT productid, COUNT(*) AS launched FROM reached WHERE step_no = 1 GROUP BY productid) p
CROSS JOIN steps s LEFT JOIN reached r ON r.productid = p.productid AND r.step_no = s.step_no
GROUP BY p.productid, p.launched, s.step_no, s.step
"""


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, how many devices get from launching the app to paying,
    step by step, in order and within 14 days."""
    reached = steps_reached(
        _events(spark, folder), ["productid", "offset"], "starttime", "event", FUNNEL_STEPS, FUNNEL_WINDOW_MS
    )
    return funnel(reached, "productid", FUNNEL_STEPS)


ENRICHMENT_FANOUT_SQL = """
SELECT e."offset", e.n_events, COALESCE(p.n_profiles, 0) AS n_profiles,
       e.n_events * GREATEST(COALESCE(p.n_profiles, 0), 1) AS n_rows
FROM (SELECT "offset", COUNT(*) AS n_events FROM event_docs
      WHERE "offset" IS NOT NULL GROUP BY "offset") e
LEFT JOIN (SELECT "offset", COUNT(*) AS n_profiles FROM account_docs
           WHERE "offset" IS NOT NULL GROUP BY "offset") p
ON e."offset" = p."offset"
"""


def enrichment_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: events, matching profile documents and enriched rows."""
    return fanout(_events(spark, folder), _profiles(spark, folder), "offset")


DEVICE_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT productid, "offset",
         CAST(floor((starttime + 28800000) / 86400000.0) AS BIGINT) AS day
  FROM event_docs
  WHERE productid IS NOT NULL AND "offset" IS NOT NULL AND starttime IS NOT NULL
), cohorts AS (
  SELECT *, MIN(day) OVER (PARTITION BY productid, "offset") AS first_day FROM active
), counted AS (
  SELECT productid, first_day, CAST(day - first_day AS INTEGER) AS day_no, COUNT(*) AS n_devices
  FROM cohorts GROUP BY ALL
)
SELECT productid,
       CAST(strftime(DATE '1970-01-01' + CAST(first_day AS INTEGER), '%Y%m%d') AS INTEGER) AS cohort_day,
       day_no,
       MAX(CASE WHEN day_no = 0 THEN n_devices END) OVER (PARTITION BY productid, first_day) AS n_cohort,
       n_devices,
       n_devices / MAX(CASE WHEN day_no = 0 THEN n_devices END)
                   OVER (PARTITION BY productid, first_day) AS rate
FROM counted
"""


def device_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and first-use day: how many of the new devices come back on
    each later day (UTC+8 days of the start time)."""
    return retention(_events(spark, folder), "productid", "offset", "starttime")


UNMATCHED_EVENTS_SQL = """
SELECT e.productid, COUNT(*) AS n_events,
       COUNT(*) FILTER (WHERE e."offset" IS NULL OR e."offset" NOT IN
           (SELECT "offset" FROM account_docs WHERE "offset" IS NOT NULL)) AS n_unmatched
FROM event_docs e GROUP BY e.productid
"""


def unmatched_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: events, and events that find no profile document."""
    return unmatched(_events(spark, folder), _profiles(spark, folder), "productid", "offset")


# ------------------------------------------------------------- statistics

SLIDING_MAX_DURATION_SQL = """
WITH r AS (
  SELECT "offset",
         row_number() OVER w AS seq,
         max(_td_event_duration) OVER (w ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
           AS max_duration
  FROM event_docs
  WHERE "offset" IS NOT NULL AND starttime IS NOT NULL
    AND _td_event_duration IS NOT NULL
  WINDOW w AS (PARTITION BY "offset"
               ORDER BY starttime, updatetime NULLS FIRST, _td_event_duration)
)
SELECT "offset", seq, max_duration FROM r WHERE seq >= 2
"""

def event_order() -> list:
    """Order of a device's events: start time, then arrival (null first), then
    duration, so tied rows never change a result."""
    return [
        F.col("starttime").asc(),
        F.col("updatetime").asc_nulls_first(),
        F.col("_td_event_duration").asc(),
    ]


EVENT_ORDER_COLUMNS = ["starttime", "updatetime", "_td_event_duration"]


def device_events(events: DataFrame) -> DataFrame:
    """Events that have a place in a device's order, with the columns used."""
    return events.select("offset", *EVENT_ORDER_COLUMNS).where(
        F.col("offset").isNotNull()
        & F.col("starttime").isNotNull()
        & F.col("_td_event_duration").isNotNull()
    )


def sliding_max_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, the greatest duration of every window of k consecutive events."""
    return sliding_max(
        device_events(_events(spark, folder)),
        ["offset"],
        event_order(),
        "_td_event_duration",
        SLIDING_WINDOW,
        out="max_duration",
    )


KTH_LARGEST_DURATION_SQL = """
SELECT productid, MIN(_td_event_duration) AS kth_duration FROM (
  SELECT productid, _td_event_duration,
         row_number() OVER (PARTITION BY productid ORDER BY _td_event_duration DESC) AS r
  FROM event_docs
  WHERE productid IS NOT NULL AND _td_event_duration IS NOT NULL
) WHERE r <= 3 GROUP BY productid
"""


def kth_largest_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the k-th largest event duration (or the smallest)."""
    return kth_largest(
        _events(spark, folder), ["productid"], "_td_event_duration", KTH, "kth_duration"
    )


TOP_K_DURATIONS_SQL = """
SELECT productid, CAST(r AS INTEGER) AS rank, _td_event_duration AS duration FROM (
  SELECT productid, _td_event_duration,
         row_number() OVER (PARTITION BY productid ORDER BY _td_event_duration DESC) AS r
  FROM event_docs
  WHERE productid IS NOT NULL AND _td_event_duration IS NOT NULL
) WHERE r <= 3
"""


def top_k_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the k largest event durations with their rank."""
    ranked = top_k(_events(spark, folder), ["productid"], "_td_event_duration", TOP_K)
    return ranked.withColumnRenamed("_td_event_duration", "duration")


# ------------------------------------------------------------ copies, loads

DEDUPED_EVENTS_SQL = "SELECT DISTINCT * FROM event_docs"


def dedupe_event_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The event collection without exact re-delivered copies."""
    return _events(spark, folder).distinct()


SYNTHESIZED_EVENTS_SQL = "SELECT {cols} FROM event_docs".format(
    cols=", ".join(
        f"_td_current_province + {SYNTH_PROVINCE_DELTA} AS _td_current_province"
        if c == "_td_current_province"
        else f"CAST({SYNTH_DAY} AS INTEGER) AS starttime_day"
        if c == "starttime_day"
        else f'"{c}"'
        for c in EVENT_COLUMNS
    )
)


def synthesize_event_day(spark: SparkSession, folder: str) -> DataFrame:
    """Clone all events under another day and province code into a collection."""
    store = DocumentStore(spark, root=scratch_path(spark, "documents"), fmt="json")
    clones = synthesize_events(_events(spark, folder), SYNTH_DAY, SYNTH_PROVINCE_DELTA)
    store.append(clones, "synthesized_events")
    return store.read("synthesized_events", EVENT_SCHEMA)


ACTIONS_SQL = "SELECT {cols} FROM event_docs".format(
    cols=", ".join(f'"{c}"' for c in ACTION_COLUMNS)
)


def load_action_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse load of kind action; returns the rows appended to the table.

    The brand matches of the loaded documents are published first; event
    documents carry no brand code, so that collection is replaced by an empty
    one and the events are scanned once, by the load itself.
    """
    tables = TableFolder(spark, folder)
    store = DocumentStore(spark, root=scratch_path(spark, "documents"), fmt="json")
    name = unique_name("action")
    schema = EVENT_SCHEMA
    action_schema = struct([(c, schema[c].dataType) for c in ACTION_COLUMNS])
    create_empty_table(spark, name, action_schema, scratch_path(spark, name))
    docs = _events(spark, folder)
    run_warehouse_load(
        store, docs, tables.read("dictionary_items", DICTIONARY_SCHEMA), "action",
        name, "brand_matches", profiles_for_brands=brand_codes(docs),
    )
    return spark.table(name)


PARTITIONED_EVENTS_SQL = "SELECT * FROM event_docs"
PARTITION_COMPRESSION = "zstd"


def replace_partitioned_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create or replace a compressed table of the events, one partition per day."""
    name = unique_name("events_by_day")
    path = scratch_path(spark, name)
    events = _events(spark, folder)
    replace_table(events, name, path, PARTITION_COMPRESSION, ["starttime_day"])
    return project(spark.table(name), EVENT_COLUMNS)


EXPORTED_DOCUMENTS_SQL = "SELECT * FROM event_docs"


def export_documents_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Export the event collection (all columns, in order) to a new Parquet folder."""
    path = scratch_path(spark, "export")
    export_parquet(spread(_events(spark, folder)), path, EVENT_COLUMNS)
    return read_parquet(spark, path)


def index_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Number every event row with a unique id above 0, stored with the rows."""
    path = scratch_path(spark, "indexed")
    indexed = assign_ids(spread(_events(spark, folder)), base=0)
    indexed.write.mode("errorifexists").parquet(path)
    return read_parquet(spark, path)


BEHAVIOUR_TABLE_SQL = "SELECT * FROM behaviour_rows"


def refresh_behaviour_table(spark: SparkSession, folder: str) -> DataFrame:
    """One tick of the periodic full refresh of the behaviour table."""
    tables = TableFolder(spark, folder)
    name = unique_name("behaviour")
    create_empty_table(spark, name, struct(BEHAVIOUR_FIELDS), scratch_path(spark, name))
    query = start_refresh(
        spark,
        lambda: tables.read("behaviour_rows"),
        name,
        BEHAVIOUR_COLUMNS,
        scratch_path(spark, "refresh_checkpoint"),
        once=True,
    )
    query.awaitTermination()
    return spark.table(name)


LEGACY_ACTIONS_SQL = "SELECT {cols} FROM legacy_actions".format(
    cols=", ".join(f'"{c}"' for c in LEGACY_ACTION_COLUMNS)
)


def load_legacy_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the nested params and append legacy actions to their table."""
    name = unique_name("legacy_action")
    create_empty_table(spark, name, struct(LEGACY_ACTION_FIELDS), scratch_path(spark, name))
    docs = TableFolder(spark, folder).read("legacy_actions", LEGACY_DOC_SCHEMA)
    append_by_position(project(drop_columns(docs, "params"), LEGACY_ACTION_COLUMNS), name)
    return spark.table(name)


# ------------------------------------------------------------ added jobs

PROFILE_KEY_ENRICHED_SQL = (
    "SELECT {ev}, {attrs} FROM event_docs e LEFT JOIN account_docs p"
    ' ON e.productid = p.productid AND e."offset" = p."offset"'
    " AND e.accountoffset = p.accountoffset"
).format(
    ev=", ".join(f'e."{c}"' for c in EVENT_COLUMNS),
    attrs=", ".join(f'p."{a}"' for a in ENRICH_ATTRIBUTES),
)


def enrich_on_profile_key(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment joined on the full profile key (product, device, account).

    Each event matches only the profile documents of its own account, so a
    device with several accounts no longer multiplies its events; visitors
    (no account) and null key parts match nothing and keep null attributes.
    """
    return enrich_events(
        _events(spark, folder), _profiles(spark, folder), ["productid", "offset", "accountoffset"]
    )


def business_day(ms: str) -> F.Column:
    """The yyyyMMdd day (UTC+8) of an epoch-millisecond column, as an integer.

    Computed from whole days since the epoch, so it does not depend on the
    session time zone.
    """
    days = F.floor((F.col(ms) + F.lit(8 * 3_600_000)) / F.lit(86_400_000)).cast("int")
    date = F.date_add(F.lit("1970-01-01").cast("date"), days)
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


EVENT_DAY_MISMATCH_SQL = """
SELECT productid, COUNT(*) AS n_events,
       COUNT(*) FILTER (WHERE starttime_day <> CAST(strftime(DATE '1970-01-01'
           + CAST(floor((starttime + 28800000) / 86400000) AS INTEGER), '%Y%m%d') AS INTEGER))
         AS n_mismatched
FROM event_docs WHERE starttime IS NOT NULL AND starttime_day IS NOT NULL
GROUP BY productid
"""


def event_day_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Audit: per product, events whose stored day disagrees with the UTC+8 day
    of their start time.

    Tables partitioned by event day file such rows under the wrong day.  Only
    events with both a start time and a stored day are counted.
    """
    events = _events(spark, folder).where(
        F.col("starttime").isNotNull() & F.col("starttime_day").isNotNull()
    )
    wrong = F.col("starttime_day") != business_day("starttime")
    return events.groupBy("productid").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(wrong, F.lit(1))).alias("n_mismatched"),
    )
