"""Jobs over the account profile documents, run against a folder of tables.

Each job takes ``(spark, folder)`` with the tables as ``<name>.parquet`` in
``folder``; writes go under the session's shared folder.  Constants ending in
``_SQL`` state the same results in plain SQL over the tables by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.audits import key_violations
from tidemark.operators.audits import unmatched_codes
from tidemark.operators.projections import preview, project, rekey
from tidemark.operators.sets import shifted_copies
from tidemark.plans.layout import (
    build_keyed_table,
    create_hash_table,
    insert_keyed,
    lookup_hashed,
    merge_keyed,
    write_hashed,
)
from tidemark.plans.loads import publish_brand_matches as publish
from tidemark.plans.loads import run_warehouse_load
from tidemark.plans.refresh import start_refresh
from tidemark.plans.transfer import export_with_constant
from tidemark.schemas import (
    ACCOUNT_DOC_COLUMNS,
    ACCOUNT_DOC_SCHEMA,
    DICTIONARY_SCHEMA,
    PROFILE_COLUMNS,
    PROFILE_KEY,
    PROFILE_SCHEMA,
    SLIM_PROFILE_COLUMNS,
    SLIM_PROFILE_FIELDS,
    STAGED_PROFILE_SCHEMA,
    struct,
)
from tidemark.session import scratch_path, unique_name
from tidemark.sources import staged
from tidemark.sources.documents import DocumentStore
from tidemark.sources.folder import TableFolder
from tidemark.sources.jdbc import read_table
from tidemark.sources.storage import OwnFolders
from tidemark.sources.warehouse import append_by_position, create_empty_table

# Hash layout of the keyed profile table: product into 4 groups, device into 8.
HASH_LEVEL1 = ("productid", 4)
HASH_LEVEL2 = ("offset", 8)
LOOKUP_PRODUCT = 1001
# Test-data growth: copies, and the product shift per copy.
AMPLIFY_COPIES = 5
AMPLIFY_STEP = 10
REKEY_DELTA = 1
PREVIEW_ROWS = 10
PREVIEW_COLUMNS = ["_td_brand", "accountid", "personcity"]


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).read("account_docs", ACCOUNT_DOC_SCHEMA)


def _dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).read("dictionary_items", DICTIONARY_SCHEMA)


def _quoted(cols: list[str]) -> str:
    return ", ".join(f'"{c}"' for c in cols)


# ------------------------------------------------------------ loads

BRAND_MATCHES_SQL = """
SELECT p._td_brand, d.id FROM account_docs p JOIN dictionary_items d ON p._td_brand = d.id
"""


def publish_brand_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a collection with every profile brand code that has a
    dictionary id, and return the collection."""
    store = DocumentStore(spark, root=scratch_path(spark, "documents"), fmt="json")
    publish(store, _profiles(spark, folder), _dictionary(spark, folder), "brand_matches")
    schema = struct(
        [("_td_brand", PROFILE_SCHEMA["_td_brand"].dataType), ("id", DICTIONARY_SCHEMA["id"].dataType)]
    )
    return store.read("brand_matches", schema)


PROFILE_LOAD_SQL = f"SELECT {_quoted(PROFILE_COLUMNS)} FROM account_docs"


def load_profile_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse load of kind profile; returns the rows appended to the table.

    The documents are scanned once, into a stored copy of the columns to load:
    both the brand matches and the table are written from it.
    """
    store = DocumentStore(spark, root=scratch_path(spark, "documents"), fmt="json")
    name = unique_name("profile")
    create_empty_table(spark, name, PROFILE_SCHEMA, scratch_path(spark, name))
    folders = OwnFolders(spark)
    docs, copy = folders.store(project(_profiles(spark, folder), PROFILE_COLUMNS), "profile_load")
    run_warehouse_load(store, docs, _dictionary(spark, folder), "profile", name, "brand_matches")
    folders.remove(copy)
    return spark.table(name)


UNMATCHED_BRAND_CODES_SQL = """
SELECT _td_brand, COUNT(*) AS n_rows FROM account_docs
WHERE _td_brand IS NULL OR _td_brand NOT IN (SELECT id FROM dictionary_items)
GROUP BY _td_brand
"""


def unmatched_brand_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Brand codes of profile documents with no dictionary id, and their rows."""
    return unmatched_codes(_profiles(spark, folder), "_td_brand", _dictionary(spark, folder))


PROFILE_EXPORT_SQL = (
    f"SELECT {_quoted(ACCOUNT_DOC_COLUMNS)}, CAST(1 AS INTEGER) AS p_id FROM account_docs"
)


def export_profiles_to_database(spark: SparkSession, folder: str) -> DataFrame:
    """Append the profile table to a database table with ``p_id = 1`` last.

    The database here is an embedded in-memory Derby instance private to this
    Spark process; on a cluster pass a shared database URL instead.
    """
    url = f"jdbc:derby:memory:{unique_name('tidemark')};create=true"
    export_with_constant(_profiles(spark, folder), url, "PROFILE_EXPORT")
    return read_table(spark, url, "PROFILE_EXPORT")


# ------------------------------------------------------------ keyed layout


def _hash_twin(spark: SparkSession, folder: str) -> str:
    """An empty keyed table with the columns that the profile table has."""
    name = unique_name("profile_keyed")
    source = TableFolder(spark, folder).read("account_docs")
    create_hash_table(
        spark, name, source.schema, scratch_path(spark, name), PROFILE_KEY, HASH_LEVEL1, HASH_LEVEL2
    )
    return name


EMPTY_PROFILE_TWIN_SQL = "SELECT * FROM account_docs WHERE FALSE"


def clone_profile_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Create an empty hash-laid-out twin of the profile table and return its rows."""
    return spark.table(_hash_twin(spark, folder))


PRODUCT_LOOKUP_SQL = f"SELECT * FROM account_docs WHERE productid = {LOOKUP_PRODUCT}"


def lookup_profiles_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Lay the profiles out by hash, then read one product's hash group only."""
    name = _hash_twin(spark, folder)
    write_hashed(spark, _profiles(spark, folder), name)
    return lookup_hashed(spark, name, LOOKUP_PRODUCT)


KEY_VIOLATIONS_SQL = """
SELECT productid, "offset", accountoffset,
       CASE WHEN productid IS NULL OR "offset" IS NULL OR accountoffset IS NULL
            THEN 'null_key' ELSE 'duplicate_key' END AS reason,
       COUNT(*) AS n_rows
FROM account_docs GROUP BY productid, "offset", accountoffset
HAVING productid IS NULL OR "offset" IS NULL OR accountoffset IS NULL OR COUNT(*) > 1
"""


def keyed_insert_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Try to insert the profiles under their primary key into an empty keyed
    table; returns the offending keys (nothing is inserted if there are any)."""
    name = _hash_twin(spark, folder)
    problems = insert_keyed(spark, _profiles(spark, folder), name)
    return problems


REKEYED_PROFILES_SQL = (
    "SELECT {others}, productid + {d} AS productid FROM account_docs".format(
        others=_quoted([c for c in ACCOUNT_DOC_COLUMNS if c != "productid"]), d=REKEY_DELTA
    )
)


def rekey_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Shift every profile's product id by a constant; the column moves last."""
    return rekey(_profiles(spark, folder), "productid", REKEY_DELTA)


AMPLIFIED_PROFILES_SQL = (
    "SELECT {others}, CAST(productid + {step} * i AS INTEGER) AS productid"
    " FROM account_docs, range(1, {n} + 1) t(i)"
).format(
    others=_quoted([c for c in ACCOUNT_DOC_COLUMNS if c != "productid"]),
    step=AMPLIFY_STEP,
    n=AMPLIFY_COPIES,
)


def amplify_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Append shifted copies of the profiles to a keyed table; returns the
    appended rows as stored.

    Copies may repeat keys, which :func:`amplify_collisions` lists beforehand.
    """
    copies = shifted_copies(_profiles(spark, folder), "productid", AMPLIFY_COPIES, AMPLIFY_STEP)
    name = _hash_twin(spark, folder)
    write_hashed(spark, copies, name)
    return project(spark.table(name), copies.columns)


KEYED_PROFILES_SQL = """
WITH known AS (
  SELECT DISTINCT * FROM account_docs
  WHERE productid IS NOT NULL AND "offset" IS NOT NULL AND accountoffset IS NOT NULL
), ranked AS (
  SELECT *, RANK() OVER key AS place, COUNT(*) OVER (
           PARTITION BY productid, "offset", accountoffset, updatetime) AS n_tied
  FROM known WINDOW key AS (
    PARTITION BY productid, "offset", accountoffset ORDER BY updatetime DESC NULLS LAST)
)
SELECT * EXCLUDE (place, n_tied) FROM ranked WHERE place = 1 AND n_tied = 1
"""


def build_keyed_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build the keyed profile table from the profile documents: the latest
    version of each key, with unusable rows set aside."""
    name = unique_name("profile_keyed")
    build_keyed_table(
        TableFolder(spark, folder).read("account_docs"), name, scratch_path(spark, name),
        scratch_path(spark, f"{name}_rejected"), PROFILE_KEY, "updatetime", HASH_LEVEL1, HASH_LEVEL2,
    )
    return spark.table(name)


def merge_staged_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the keyed profile table up to date with text-staged profiles;
    values that do not convert and unusable rows are set aside."""
    tables, name = TableFolder(spark, folder), unique_name("profile_keyed")
    stored = project(tables.read("account_docs"), PROFILE_SCHEMA.fieldNames())
    build_keyed_table(
        stored, name, scratch_path(spark, name), scratch_path(spark, f"{name}_rejected"),
        PROFILE_KEY, "updatetime", HASH_LEVEL1, HASH_LEVEL2,
    )
    staged.load_skip_bad(
        tables.read("staged_profiles"),
        PROFILE_SCHEMA,
        ["source_file", "line_no"],
        lambda good: merge_keyed(spark, name, good, "updatetime", scratch_path(spark, f"{name}_unusable")),
        scratch_path(spark, f"{name}_values"),
    )
    return spark.table(name)


AMPLIFY_COLLISIONS_SQL = """
SELECT productid, "offset", accountoffset, COUNT(*) AS n_rows FROM (
  SELECT CAST(productid + 10 * i AS INTEGER) AS productid, "offset", accountoffset
  FROM account_docs, range(0, 6) t(i)
) WHERE productid IS NOT NULL AND "offset" IS NOT NULL AND accountoffset IS NOT NULL
GROUP BY productid, "offset", accountoffset HAVING COUNT(*) > 1
"""


def amplify_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Primary keys that collide once the profiles are grown by shifted copies.

    Only the key columns are expanded, six rows per profile, and counted with
    a partial aggregation.
    """
    keys = _profiles(spark, folder).select(*PROFILE_KEY)
    grown = keys.unionByName(
        project(shifted_copies(keys, "productid", AMPLIFY_COPIES, AMPLIFY_STEP), PROFILE_KEY)
    )
    found = key_violations(grown, PROFILE_KEY)
    return found.where(F.col("reason") == "duplicate_key").select(*PROFILE_KEY, "n_rows")


# ------------------------------------------------------------ staged loads

def _strict_sql(col: str, kind: str) -> str:
    return (
        f"TRY_CAST(NULLIF(regexp_extract(\"{col}\","
        f" '^[ \\t\\n\\x0B\\f\\r]*([+-]?[0-9]+)[ \\t\\n\\x0B\\f\\r]*$', 1), '') AS {kind})"
    )


def _typed_profile_sql() -> tuple[str, str]:
    typed, bad = [], []
    for f in PROFILE_SCHEMA.fields:
        if f.dataType.simpleString() in ("int", "bigint"):
            kind = "INTEGER" if f.dataType.simpleString() == "int" else "BIGINT"
            expr = _strict_sql(f.name, kind)
            typed.append(f'{expr} AS "{f.name}"')
            bad.append(f'("{f.name}" IS NOT NULL AND {expr} IS NULL)')
        else:
            typed.append(f'"{f.name}"')
    return ", ".join(typed), " OR ".join(bad)


_TYPED, _BAD = _typed_profile_sql()
GOOD_STAGED_PROFILES_SQL = f"SELECT {_TYPED} FROM staged_profiles WHERE NOT ({_BAD})"

REJECTED_PROFILE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT source_file, line_no, '{f.name.lower()}' AS column_name,"
    f' "{f.name}" AS raw_value FROM staged_profiles'
    f' WHERE "{f.name}" IS NOT NULL AND {_strict_sql(f.name, "INTEGER" if f.dataType.simpleString() == "int" else "BIGINT")} IS NULL'
    for f in PROFILE_SCHEMA.fields
    if f.dataType.simpleString() in ("int", "bigint")
)


def _staged_load(spark: SparkSession, folder: str) -> tuple[str, str]:
    staged_rows = TableFolder(spark, folder).read("staged_profiles", STAGED_PROFILE_SCHEMA)
    name = unique_name("profile")
    create_empty_table(spark, name, PROFILE_SCHEMA, scratch_path(spark, name))
    rejects = scratch_path(spark, "rejected")
    staged.load_skip_bad(
        staged_rows,
        PROFILE_SCHEMA,
        ["source_file", "line_no"],
        lambda good: append_by_position(good, name),
        rejects,
    )
    return name, rejects


def load_profiles_skip_bad(spark: SparkSession, folder: str) -> DataFrame:
    """Load text-staged profiles into the typed table, setting bad rows aside;
    returns the rows loaded."""
    name, _ = _staged_load(spark, folder)
    return spark.table(name)


def rejected_profile_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The side output of the skip-bad load: each staged value that failed."""
    _, rejects = _staged_load(spark, folder)
    return spark.read.parquet(rejects)


# ------------------------------------------------------------ quick looks


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Any ten profile rows, three columns; nulls stay null."""
    return preview(_profiles(spark, folder), PREVIEW_COLUMNS, PREVIEW_ROWS)


# The slim profile table takes the account id as identity and the update time
# as record time.
SLIM_PROFILE_SOURCE = {"identity_id": "accountid", "recTime": "updatetime"}


def slim_profiles(profiles: DataFrame) -> DataFrame:
    """The 17 slim-profile columns of account profile documents."""
    return profiles.select(
        *[F.col(SLIM_PROFILE_SOURCE.get(c, c)).alias(c) for c in SLIM_PROFILE_COLUMNS]
    )


SLIM_PROFILES_SQL = "SELECT {cols} FROM account_docs".format(
    cols=", ".join(
        f'"{SLIM_PROFILE_SOURCE[c]}" AS "{c}"' if c in SLIM_PROFILE_SOURCE else f'"{c}"'
        for c in SLIM_PROFILE_COLUMNS
    )
)


def refresh_slim_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One tick of the periodic overwrite of the 17-column slim profile table."""
    name = unique_name("slim_profile")
    create_empty_table(spark, name, struct(SLIM_PROFILE_FIELDS), scratch_path(spark, name))
    query = start_refresh(
        spark,
        lambda: slim_profiles(_profiles(spark, folder)),
        name,
        SLIM_PROFILE_COLUMNS,
        scratch_path(spark, "refresh_checkpoint"),
        once=True,
    )
    query.awaitTermination()
    return spark.table(name)
