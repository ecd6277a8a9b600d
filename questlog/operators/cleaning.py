"""From landed rows to the clean event table.

``clean_events`` is the backfill load: keep valid rows, keep the earliest-ingested copy of
each ``event_id``, type the columns and derive ``event_date``. Each step is also exposed on its
own so that daily loads, audits and streams reuse exactly the same rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.utils import AnalysisException

from questlog.functions.timeparse import (
    date_text_sql,
    utc_date_sql,
    utc_instant_sql,
)
from questlog.functions.validation import rejection_reason, valid_raw_row
from questlog.schema import (
    BOOLEAN_COLUMNS,
    DOUBLE_COLUMNS,
    EVENT_SCHEMA,
    FINAL_TIE_COLUMNS,
    INT_COLUMNS,
    LANDING_COLUMNS,
    LANDING_DAY_COLUMN,
    REPORTED_COLUMNS,
)
from questlog.sources.workspace import written

#: Rows of a file whose marks share a bitmap; at most 32,768.
MARKED_TOGETHER = 4096

# Two copies of one event_id ingested in the same second and landed the same day are told
# apart by the content that reports read: the copy with more of those fields filled wins, then
# the smaller value of each in turn (NULL last). Copies that agree on all of them give every
# report the same result whichever is kept, so reports stay deterministic while a scan for a
# narrow report still skips the wide, unread columns. Any engine can reproduce this order, and
# it only costs comparisons when the earlier keys tie.


def validate_events(df: DataFrame) -> DataFrame:
    """Keep rows with event, user and session ids, one of the five event types (exactly) and
    an event time that is a real UTC instant."""
    return df.filter(valid_raw_row())


def rejected_rows(df: DataFrame) -> DataFrame:
    """Rows that fail validation, each with the first rule it breaks as ``reason``."""
    return df.withColumn("reason", rejection_reason()).filter(F.col("reason").isNotNull())


def _earliest_copy_window(df: DataFrame, key: Sequence[str], last: Sequence[str] = ()) -> str:
    """SQL text of the row number of each copy of ``key`` in keep-first order; columns ``last``
    decide between copies that agree on all that reports read.

    Written as one SQL expression so that a wide order is built in a single call."""
    content = [c for c in REPORTED_COLUMNS if c in set(df.columns)]
    filled = " + ".join(f"CASE WHEN `{c}` IS NOT NULL THEN 1 ELSE 0 END" for c in content)
    order = [
        f"{utc_instant_sql('ingestion_timestamp')} ASC NULLS FIRST",
        f"`{LANDING_DAY_COLUMN}` ASC NULLS FIRST",
        f"({filled}) DESC",
        *[f"`{c}` ASC NULLS LAST" for c in (*content, *FINAL_TIE_COLUMNS, *last) if c in df.columns],
    ]
    by = ", ".join(f"`{k}`" for k in key)
    return f"row_number() OVER (PARTITION BY {by} ORDER BY {', '.join(order)})"


def dedup_earliest(df: DataFrame, *key: str) -> DataFrame:
    """Keep the first-ingested copy of each ``key`` (``event_id`` if none is named).

    Copies are ordered by ingestion time (a missing time first), then landing day, then the
    most complete reported content, so every report is deterministic. The ``row_number() == 1``
    shape lets Spark cut each key to one row per task before the shuffle, so a key repeated
    many times costs no more than one copy per input task.
    """
    return (df.withColumn("_copy", F.expr(_earliest_copy_window(df, key or ("event_id",))))
            .filter("_copy = 1")
            .drop("_copy"))


def dedup_any(df: DataFrame, key: str = "event_id") -> DataFrame:
    """Keep one arbitrary copy per ``key``: only right when copies are identical."""
    return df.dropDuplicates([key])


def drop_later_copies(df: DataFrame, *key: str) -> DataFrame:
    """The copies that ``dedup_earliest`` keeps, found without moving wide rows, for file loads.

    Few ids arrive more than once. They are found from hashes of the ids alone, only their copies
    are put in order, and the later ones are marked by their place in the files. The rows
    themselves are read once more and passed on where they are, without the marked ones. Marks
    are sent to the rows as bitmaps, which take at most about one bit for each row of the files.
    ``key`` (``event_id`` if none is named) must not be NULL. Rows that are not read from Parquet
    files have no place and take the way of ``dedup_earliest``.
    """
    key = key or ("event_id",)
    try:
        located = df.withColumns({"_file": F.xxhash64("_metadata.file_path"),
                                  "_row": F.col("_metadata.row_index")})
    except AnalysisException:
        return dedup_earliest(df, *key)
    # Two ids with one hash only put a few more rows in order.
    repeated = (located.select(F.xxhash64(*key).alias("_key"), "_file", "_row")
                .withColumn("_copies", F.expr("count(*) OVER (PARTITION BY _key)"))
                .filter("_copies > 1"))
    copies = _join_marks(located, _marks(repeated, "repeated-events"), "left_semi")
    # All columns are stored, so all decide; only the copies pay for the wide order.
    rest = [c for c in LANDING_COLUMNS if c not in (*REPORTED_COLUMNS, *FINAL_TIE_COLUMNS)]
    later = (copies.withColumn("_copy", F.expr(_earliest_copy_window(df, key, rest)))
             .filter("_copy > 1"))
    return (_join_marks(located, _marks(later, "later-copies"), "left_anti")
            .drop("_file", "_row"))


def _marks(rows: DataFrame, purpose: str) -> DataFrame:
    """The places of ``rows`` in their files, written as one bitmap for each block of a file."""
    places = rows.selectExpr("_file AS _in", f"_row div {MARKED_TOGETHER} AS _block",
                             f"_row % {MARKED_TOGETHER} AS _at")
    return written(places.repartition("_in", "_block").groupBy("_in", "_block").agg(F.expr(
        "substring(bitmap_construct_agg(_at), 1, CAST(max(_at) div 8 + 1 AS int)) AS _bits")),
        purpose)


def _join_marks(located: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """The rows whose place is marked (``left_semi``) or is not (``left_anti``)."""
    at = f"_row % {MARKED_TOGETHER}"
    byte = f"conv(hex(substring(_bits, CAST({at} div 8 + 1 AS int), 1)), 16, 10)"
    marked = F.expr(f"_file = _in AND _row div {MARKED_TOGETHER} = _block AND "
                    f"coalesce(getbit(CAST({byte} AS int), CAST({at} % 8 AS int)), 0) = 1")
    return located.join(F.broadcast(marks), marked, how)


def _typed_sql(df: DataFrame) -> dict[str, str]:
    """SQL text that turns landed numbers and flags into their table types, by column."""
    return {f.name: f"try_cast(`{f.name}` AS {EVENT_SCHEMA[f.name].dataType.simpleString()})"
            for f in df.schema.fields
            if f.name in (*INT_COLUMNS, *DOUBLE_COLUMNS, *BOOLEAN_COLUMNS)
            and f.dataType != EVENT_SCHEMA[f.name].dataType}


def _times_sql(df: DataFrame) -> dict[str, str]:
    """SQL text that turns landed texts into instants and dates, by column."""
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    parse = {"event_timestamp": utc_instant_sql, "ingestion_timestamp": utc_instant_sql,
             "install_date": date_text_sql}
    out = {name: sql(name) for name, sql in parse.items() if name in texts}
    if "event_timestamp" in texts:
        out["event_date"] = utc_date_sql("event_timestamp")
    return out


def _replaced(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def coerce_types(df: DataFrame) -> DataFrame:
    """Integer, money and flag columns in their table types; NaN or text becomes NULL."""
    return _replaced(df, _typed_sql(df))


def normalize_timestamps(df: DataFrame) -> DataFrame:
    """The two instants and the install date parsed, with ``event_date`` (UTC); rows without a
    real event time are dropped."""
    return _replaced(df, _times_sql(df)).filter(F.col("event_timestamp").isNotNull())


def stage_events(df: DataFrame, *kept: str) -> DataFrame:
    """The 78 columns of the event table in order and in their types, from landed rows or from
    rows that are typed in part. Absent columns become typed NULLs; columns ``kept`` follow as
    they are.

    All columns are computed in one projection, written as text so that it is built in one call.
    """
    known = _typed_sql(df) | _times_sql(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in EVENT_SCHEMA.fields:
        name, kind = field.name, field.dataType.simpleString()
        expr = known.get(name) or (
            f"CAST(NULL AS {kind})" if name not in types else
            f"`{name}`" if types[name] == field.dataType else f"try_cast(`{name}` AS {kind})")
        out.append(f"{expr} AS `{name}`")
    return df.selectExpr(*out, *kept)


def clean_events(raw: DataFrame, narrow: bool = False) -> DataFrame:
    """The clean event table from landed rows: valid rows, one per ``event_id`` (earliest
    ingested), typed, with ``event_date``.

    Loads pass ``narrow`` to find copies by ``drop_later_copies``, which writes two small tables
    first; reports read few columns and stay one lazy plan.
    """
    valid = validate_events(raw)
    return stage_events(drop_later_copies(valid) if narrow else dedup_earliest(valid))
