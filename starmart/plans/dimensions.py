"""Dimension loads of the tram-operations warehouse.

Each load cleans its source, rejects lines that break a rule (keeping them,
with the reason, for quarantine), and merges the rest into the dimension.
Staged files carry several snapshots; applying them in date order as type 1
upserts leaves every key with the values of its latest snapshot, which one
aggregation computes directly. ``upsert`` applies a new snapshot to an
existing dimension table during an incremental load.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.columns import INTEGER_TEXT, ISO_DATE_TEXT, hex_color
from starmart.operators.merge import ensure_member, scd2_merge, type2_history, upsert
from starmart.operators.model import map_columns
from starmart.operators.sqltext import run_sql

TRAM_DIM = T.StructType(
    [
        T.StructField("id_tram", T.IntegerType(), False),
        T.StructField("model", T.StringType(), True),
        T.StructField("production_year", T.ShortType(), True),
        T.StructField("last_service_date", T.DateType(), True),
    ]
)
MALFUNCTION_DIM = T.StructType(
    [
        T.StructField("id_malfunction", T.IntegerType(), False),
        T.StructField("malfunction_type", T.StringType(), True),
        T.StructField("malfunction_description", T.StringType(), True),
        T.StructField("on_site_repair_possible", T.BooleanType(), False),
    ]
)
DRIVER_DIM = T.StructType(
    [
        T.StructField("id_driver", T.IntegerType(), False),
        T.StructField("driver_pesel", T.StringType(), False),
        T.StructField("driver_name", T.StringType(), True),
        T.StructField("driver_surname", T.StringType(), True),
        T.StructField("experience_category", T.StringType(), True),
        T.StructField("row_effective_date", T.DateType(), False),
        T.StructField("row_expiration_date", T.DateType(), True),
        T.StructField("is_current", T.BooleanType(), False),
    ]
)
ROUTE_DIM = T.StructType(
    [
        T.StructField("id_route", T.LongType(), False),
        T.StructField("route_short_name", T.StringType(), True),
        T.StructField("route_long_name", T.StringType(), True),
        T.StructField("route_color", T.StringType(), True),
    ]
)
STOP_DIM = T.StructType(
    [
        T.StructField("id_stop", T.LongType(), False),
        T.StructField("stop_name", T.StringType(), True),
        T.StructField("stop_lat", T.DecimalType(9, 6), True),
        T.StructField("stop_lon", T.DecimalType(9, 6), True),
        T.StructField("stop_code", T.StringType(), True),
        T.StructField("district", T.StringType(), True),
    ]
)
TRIP_DIM = T.StructType(
    [
        T.StructField("id_trip", T.LongType(), False),
        T.StructField("trip_headsign", T.StringType(), True),
        T.StructField("trip_short_name", T.StringType(), True),
        T.StructField("direction_id", T.BooleanType(), True),
        T.StructField("wheelchair_accessible", T.BooleanType(), True),
    ]
)

# The member standing for "no malfunction" ("Brak" = none, "Brak awarii" = no failure).
NO_MALFUNCTION = (-1, "Brak", "Brak awarii", False)

DRIVER_KEY_TEXT = r"^[0-9]{11}$"


@dataclass(frozen=True)
class Loaded:
    """A load's resulting rows, its rejected source lines with a ``reason``, and the schedule rows it accepted."""

    rows: DataFrame
    rejected: DataFrame
    accepted: DataFrame | None = None


def _assessed(source: DataFrame, rows: DataFrame, schema: T.StructType) -> Loaded:
    """Rows of a schedule dimension with the source rows behind them and the rejected ones."""
    return Loaded(
        _conform(rows, schema),
        source.where(F.col("reason").isNotNull()),
        source.where(F.col("reason").isNull()).drop("reason"),
    )


def _first_reason(*rules: tuple[Column, str]) -> Column:
    expr = F.lit(None).cast("string")
    for cond, reason in reversed(rules):
        expr = F.when(cond, F.lit(reason)).otherwise(expr)
    return expr


def _longer(*limits: tuple[Column | str, int]) -> Column:
    """True when any of the texts has more characters than its limit."""
    return reduce(lambda a, b: a | b, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in limits])


# Text cleaning rules as Spark SQL, over one column or expression.
def _clean_sql(c: str) -> str:
    """Carriage returns and surrounding spaces removed."""
    return f"trim(replace({c}, char(13), ''))"


def clean_text(c: str) -> Column:
    """A text column without carriage returns and surrounding spaces, as the staged files are cleaned."""
    return F.expr(_clean_sql(c))


def _int_sql(t: str) -> str:
    return f"CASE WHEN {t} RLIKE '{INTEGER_TEXT}' THEN try_cast({t} AS INT) END"


def _is_int_sql(t: str) -> str:
    return f"({t} RLIKE '{INTEGER_TEXT}' AND try_cast({t} AS INT) IS NOT NULL)"


def _date_sql(t: str) -> str:
    return f"CASE WHEN {t} RLIKE '{ISO_DATE_TEXT}' THEN try_to_date({t}, 'yyyy-MM-dd') END"


def _bad_date_sql(t: str) -> str:
    return f"(length({t}) > 0 AND ({_date_sql(t)}) IS NULL)"


def _reasons_sql(staged: DataFrame, rules: list[tuple[str, str]]) -> str:
    """CASE expression naming the first failed rule; a short line fails first."""
    if "_short_line" in staged.columns:
        rules = [("_short_line", "short_line")] + rules
    whens = " ".join(f"WHEN {cond} THEN '{reason}'" for cond, reason in rules)
    return f"CASE {whens} END"


def _accept_snapshot_lines(
    lines: DataFrame, key: str, values: list[str], raw: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split cleaned staged lines into accepted ones and rejected ones.

    ``lines`` carries ``snapshot_date``, the raw columns, the cleaned ``key``
    and ``values``, and ``reason`` (NULL when the line passed its own rules).
    Identical cleaned lines count once; a key with two different cleaned lines
    in one snapshot has all of them rejected as ``conflict``.
    Returns (accepted distinct cleaned lines, distinct rejected raw lines).

    One shuffle by the business key serves every step: the conflict window
    over (key, snapshot), the distinct lines and the later per-key merge all
    need rows of one key together, and a key's lines are few.
    """
    spark = lines.sparkSession
    vals = ", ".join(values)
    assessed = run_sql(
        spark,
        f"""
        SELECT *, CASE WHEN reason IS NULL AND size(collect_set(CASE WHEN reason IS NULL THEN struct({vals}) END)
                            OVER (PARTITION BY {key}, snapshot_date)) > 1
                       THEN 'conflict' ELSE reason END AS _final_reason
        FROM (SELECT /*+ REPARTITION({key}) */ * FROM {{lines}})
        """,
        lines=lines,
    )
    accepted = run_sql(
        spark,
        f"SELECT DISTINCT snapshot_date, {key}, {vals} FROM {{j}} WHERE _final_reason IS NULL",
        j=assessed,
    )
    rejected = run_sql(
        spark,
        f"""
        SELECT snapshot_date, {", ".join(raw)}, reason FROM (
            SELECT DISTINCT {key}, snapshot_date, {", ".join(raw)}, _final_reason AS reason
            FROM {{j}} WHERE _final_reason IS NOT NULL)
        """,
        j=assessed,
    )
    return accepted, rejected


def _latest_per_key(accepted: DataFrame, key: str, values: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Type 1 replay of snapshots in date order: each key keeps its latest values."""
    casts = {f.name: f.dataType.simpleString() for f in schema.fields} if schema is not None else {}

    def out(c: str, src: str) -> str:
        return f"CAST({src} AS {casts[c]}) AS {c}" if c in casts else f"{src} AS {c}"

    picked = ", ".join(out(v, f"_v.{v}") for v in values)
    return run_sql(
        accepted.sparkSession,
        f"""
        SELECT {out(key, key)}, {picked}
        FROM (SELECT {key}, max_by(struct({", ".join(values)}), snapshot_date) AS _v FROM {{a}} GROUP BY {key})
        """,
        a=accepted,
    )


# -- trams -------------------------------------------------------------------

TRAM_RAW = ["tram_id", "model", "production_date", "last_service_date"]


def accept_tram_lines(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned tram lines (one per id and snapshot) and rejected lines with their reason."""
    reason = _reasons_sql(
        staged,
        [
            (f"_id IS NULL OR NOT {_is_int_sql('_id')}", "bad_key"),
            (f"({_date_sql('_prod')}) IS NULL OR {_bad_date_sql('_last')}", "bad_date"),
            ("length(model) > 100", "too_long"),
        ],
    )
    lines = run_sql(
        staged.sparkSession,
        f"""
        SELECT snapshot_date, {", ".join(TRAM_RAW)}, {_int_sql('_id')} AS id_tram, model AS model_clean,
               CAST(year({_date_sql('_prod')}) AS SMALLINT) AS production_year,
               {_date_sql('_last')} AS last_service, {reason} AS reason
        FROM (SELECT *, {_clean_sql('tram_id')} AS _id, {_clean_sql('production_date')} AS _prod,
                     {_clean_sql('last_service_date')} AS _last
              FROM {{staged}})
        """,
        staged=staged,
    )
    accepted, rejected = _accept_snapshot_lines(
        lines, "id_tram", ["model_clean", "production_year", "last_service"], TRAM_RAW
    )
    accepted = accepted.selectExpr(
        "snapshot_date", "id_tram", "model_clean AS model", "production_year", "last_service AS last_service_date"
    )
    return accepted, rejected


def load_trams(staged: DataFrame, target: DataFrame | None = None) -> Loaded:
    """Type 1 merge of the staged trams file, snapshot by snapshot, into the tram dimension."""
    accepted, rejected = accept_tram_lines(staged)
    values = ["model", "production_year", "last_service_date"]
    latest = _latest_per_key(accepted, "id_tram", values, TRAM_DIM)
    rows = latest if target is None else _conform(upsert(target, latest, ["id_tram"], values), TRAM_DIM)
    return Loaded(rows, rejected)


# -- malfunctions ------------------------------------------------------------

MALFUNCTION_RAW = ["malfunction_id", "type", "description"]


def accept_malfunction_lines(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    reason = _reasons_sql(
        staged,
        [
            (f"_id IS NULL OR NOT {_is_int_sql('_id')}", "bad_key"),
            ("length(type) > 100 OR length(_descr) > 255", "too_long"),
        ],
    )
    lines = run_sql(
        staged.sparkSession,
        f"""
        SELECT snapshot_date, {", ".join(MALFUNCTION_RAW)}, {_int_sql('_id')} AS id_malfunction,
               type AS malfunction_type, _descr AS malfunction_description, {reason} AS reason
        FROM (SELECT *, {_clean_sql('malfunction_id')} AS _id,
                     nullif(replace(description, char(13), ''), '') AS _descr
              FROM {{staged}})
        """,
        staged=staged,
    )
    return _accept_snapshot_lines(
        lines, "id_malfunction", ["malfunction_type", "malfunction_description"], MALFUNCTION_RAW
    )


def load_malfunctions(staged: DataFrame, target: DataFrame | None = None) -> Loaded:
    """Type 1 merge of the malfunction catalogue plus the ``-1`` "no malfunction" member.

    New ids are inserted with ``on_site_repair_possible`` false; the flag is
    never updated.
    """
    spark = staged.sparkSession
    accepted, rejected = accept_malfunction_lines(staged)
    values = ["malfunction_type", "malfunction_description"]
    latest = _latest_per_key(accepted, "id_malfunction", values, MALFUNCTION_DIM)
    if target is None:
        rows = latest.withColumn("on_site_repair_possible", F.lit(False))
    else:
        rows = upsert(target, latest, ["id_malfunction"], values, {"on_site_repair_possible": F.lit(False)})
    member = spark.createDataFrame([NO_MALFUNCTION], MALFUNCTION_DIM)
    return Loaded(_conform(ensure_member(rows, "id_malfunction", member), MALFUNCTION_DIM), rejected)


# -- drivers -----------------------------------------------------------------

DRIVER_RAW = ["driver_pesel", "driver_name", "driver_surname", "experience_category"]
DRIVER_TRACKED = ["experience_category"]
DRIVER_OVERWRITTEN = ["driver_name", "driver_surname"]


def accept_driver_lines(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned driver lines: one per key and snapshot, and the rejected ones."""
    reason = _reasons_sql(
        staged,
        [
            (f"pesel IS NULL OR NOT (pesel RLIKE '{DRIVER_KEY_TEXT}')", "bad_key"),
            ("greatest(length(name_clean), length(surname_clean), length(category_clean)) > 50", "too_long"),
        ],
    )
    lines = run_sql(
        staged.sparkSession,
        f"""
        SELECT snapshot_date, {", ".join(DRIVER_RAW)}, pesel, name_clean, surname_clean, category_clean,
               {reason} AS reason
        FROM (SELECT *, {_clean_sql('driver_pesel')} AS pesel, {_clean_sql('driver_name')} AS name_clean,
                     {_clean_sql('driver_surname')} AS surname_clean,
                     lower(nullif({_clean_sql('experience_category')}, '')) AS category_clean
              FROM {{staged}})
        """,
        staged=staged,
    )
    accepted, rejected = _accept_snapshot_lines(
        lines, "pesel", ["name_clean", "surname_clean", "category_clean"], DRIVER_RAW
    )
    accepted = accepted.selectExpr(
        "snapshot_date",
        "pesel AS driver_pesel",
        "name_clean AS driver_name",
        "surname_clean AS driver_surname",
        "category_clean AS experience_category",
    )
    return accepted, rejected


def load_drivers_history(staged: DataFrame) -> Loaded:
    """Type 2 driver dimension from every snapshot of the drivers file.

    A new version opens whenever the experience category changes; name
    changes overwrite the version in force.
    """
    accepted, rejected = accept_driver_lines(staged)
    rows = type2_history(
        accepted, "driver_pesel", DRIVER_TRACKED, DRIVER_OVERWRITTEN, "snapshot_date", "id_driver"
    )
    return Loaded(_conform(rows, DRIVER_DIM), rejected)


def apply_driver_snapshot(dim: DataFrame, staged: DataFrame, as_of: _dt.date) -> Loaded:
    """Apply one drivers-file snapshot to an existing type 2 driver dimension."""
    accepted, rejected = accept_driver_lines(staged.where(F.col("snapshot_date") == F.lit(as_of)))
    rows = scd2_merge(
        dim, accepted.drop("snapshot_date"), "driver_pesel", DRIVER_TRACKED, DRIVER_OVERWRITTEN, as_of, "id_driver"
    )
    return Loaded(_conform(rows, DRIVER_DIM), rejected)


# -- schedule dimensions -------------------------------------------------------


def load_routes(routes: DataFrame, target: DataFrame | None = None) -> Loaded:
    """Tram lines: names as given, colour normalised to ``#RRGGBB``."""
    color = hex_color("route_color")
    reason = _first_reason(
        (F.col("route_id").isNull(), "bad_key"),
        (_longer(("route_short_name", 20), ("route_long_name", 255), (color, 7)), "too_long"),
    )
    assessed = routes.withColumn("reason", reason)
    rows = map_columns(
        assessed.where(F.col("reason").isNull()),
        {
            "id_route": "route_id",
            "route_short_name": "route_short_name",
            "route_long_name": "route_long_name",
            "route_color": color,
        },
    )
    if target is not None:
        rows = upsert(target, rows, ["id_route"], ["route_short_name", "route_long_name", "route_color"])
    return _assessed(assessed, rows, ROUTE_DIM)


def _coordinate(c: str) -> Column:
    v = F.col(c)
    return F.when(v.isNull() | (v == 0.0), F.lit(None)).otherwise(v.cast("decimal(9,6)"))


def load_stops(stops: DataFrame, target: DataFrame | None = None) -> Loaded:
    """Stop platforms: trimmed names, decimal coordinates (0.0 means unknown)."""
    name = F.trim("stop_name")
    reason = _first_reason(
        (F.col("stop_id").isNull(), "bad_key"),
        (_longer((name, 100), ("stop_code", 50), ("district", 100)), "too_long"),
    )
    assessed = stops.withColumn("reason", reason)
    rows = assessed.where(F.col("reason").isNull()).select(
        F.col("stop_id").cast("bigint").alias("id_stop"),
        name.alias("stop_name"),
        _coordinate("stop_lat").alias("stop_lat"),
        _coordinate("stop_lon").alias("stop_lon"),
        "stop_code",
        "district",
    )
    if target is not None:
        rows = upsert(
            target, rows, ["id_stop"], ["stop_name", "stop_lat", "stop_lon", "stop_code", "district"]
        )
    return _assessed(assessed, rows, STOP_DIM)


def load_trips(trips: DataFrame, target: DataFrame | None = None) -> Loaded:
    """Scheduled trips with direction and accessibility codes mapped to flags."""
    headsign = F.trim("trip_headsign")
    reason = _first_reason(
        (F.col("trip_id").isNull(), "bad_key"), (_longer((headsign, 255), ("trip_short_name", 50)), "too_long")
    )
    assessed = trips.withColumn("reason", reason)
    direction = F.when(F.col("direction_id") == 1, True).when(F.col("direction_id") == 0, False)
    rows = assessed.where(F.col("reason").isNull()).select(
        F.col("trip_id").cast("bigint").alias("id_trip"),
        headsign.alias("trip_headsign"),
        "trip_short_name",
        direction.alias("direction_id"),
        F.coalesce(F.col("wheelchair_accessible") == 1, F.lit(False)).alias("wheelchair_accessible"),
    )
    if target is not None:
        rows = upsert(
            target,
            rows,
            ["id_trip"],
            ["trip_headsign", "trip_short_name", "direction_id", "wheelchair_accessible"],
        )
    return _assessed(assessed, rows, TRIP_DIM)


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields])


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
