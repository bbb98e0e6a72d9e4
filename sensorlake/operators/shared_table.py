"""One Parquet table for streams, backfills, compaction and repairs at the same time.

Rows are first written to a folder of their own and then published: a file is moved into the place that
the catalog names for its partition.  Content is replaced by writing the new files aside and pointing the
partition there, so readers find either the old files or the new ones.  Old files stay where they were.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.schemas import PARTITION_COLUMNS, READING_COLUMNS, TABLE, TABLE_COLUMNS

Partition = tuple  # (year, month, day), None for NULL
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _quoted(table: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in table.split("."))


def _file_system(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def _clause(partition: Partition) -> str:
    return ", ".join(f"{c} = {'null' if v is None else int(v)}" for c, v in zip(PARTITION_COLUMNS, partition))


def _folder(partition: Partition) -> str:
    return "/".join(f"{c}={NULL_PARTITION if v is None else v}" for c, v in zip(PARTITION_COLUMNS, partition))


def partition_folders(spark: SparkSession, table: str) -> dict[Partition, str]:
    """Where the files of each partition lie, as the catalog has it."""
    *database, name = table.split(".")
    identifier = spark._jvm.org.apache.spark.sql.catalyst.TableIdentifier(
        name, spark._jvm.scala.Option.apply(database[-1] if database else None))
    listed = spark._jsparkSession.sessionState().catalog().listPartitions(identifier, spark._jvm.scala.Option.empty())
    found = {}
    for i in range(listed.size()):
        part = listed.apply(i)
        values = [part.spec().apply(c) for c in PARTITION_COLUMNS]
        found[tuple(None if v in (None, NULL_PARTITION) else int(v) for v in values)] = part.location().toString()
    return found


def _places(spark: SparkSession, table: str, partitions: Iterable[Partition]) -> dict[Partition, str]:
    """Like :func:`partition_folders`, after creating those of ``partitions`` that are missing."""
    places = partition_folders(spark, table)
    if missing := [p for p in partitions if p not in places]:
        spark.sql(f"ALTER TABLE {_quoted(table)} ADD IF NOT EXISTS "
                  + " ".join(f"PARTITION ({_clause(p)})" for p in missing))
        places = partition_folders(spark, table)
    return places


def _files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Names and sizes of the data files in a folder."""
    system, path = _file_system(spark, folder)
    if not system.exists(path):
        return {}
    return {name: f.getLen() for f in system.listStatus(path)
            if not (name := f.getPath().getName()).startswith(("_", ".")) and f.isFile()}


def _written(spark: SparkSession, folder: str) -> dict[Partition, str]:
    """The partitions that a writer left in a folder."""
    system, root = _file_system(spark, folder)
    found, level = {}, [((), root)]
    for _ in PARTITION_COLUMNS:
        level = [((*values, f.getPath().getName().split("=", 1)[1]), f.getPath()) for values, path in level
                 for f in system.listStatus(path) if f.isDirectory() and "=" in f.getPath().getName()]
    for values, path in level:
        found[tuple(None if v == NULL_PARTITION else int(v) for v in values)] = path.toString()
    return found


def _write(rows: DataFrame, folder: str, records: int = 0) -> None:
    """Write table rows by partition, with at most ``records`` in a file if given."""
    (rows.select(*TABLE_COLUMNS).write.mode("overwrite").option("maxRecordsPerFile", records)
     .option("compression", "zstd").partitionBy(*PARTITION_COLUMNS).parquet(folder))


def _is(partition: Partition) -> Column:
    """Whether a row belongs to a partition."""
    same = [F.col(c).isNull() if v is None else F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(PARTITION_COLUMNS, partition)]
    return same[0] & same[1] & same[2]


def _move_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Put a folder in the place of an empty one in a single step; False if that has got files meanwhile."""
    fs = spark._jvm.org.apache.hadoop.fs
    kind = getattr(fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(kind, 1)
    how[0] = kind.OVERWRITE
    system, path = _file_system(spark, target)
    try:
        fs.FileContext.getFileContext(system.getUri(), spark._jsc.hadoopConfiguration()).rename(fs.Path(source), path, how)
    except Py4JJavaError:
        if _files(spark, source) and _files(spark, target):
            return False
        raise
    return True


def append(rows: DataFrame, table: str, folder: str, records: int = 0) -> None:
    """Append rows to the table by way of ``folder``, which belongs to this append alone.

    Called again with the same folder, as by a stream that repeats its last batch, it goes on where it
    stopped and adds nothing twice: a complete folder isn't written again, and files that were moved are gone.
    """
    spark = rows.sparkSession
    system, done = _file_system(spark, f"{folder}/_SUCCESS")
    if not system.exists(done):
        _write(rows.hint("rebalance", *PARTITION_COLUMNS), folder, records)
    written = _written(spark, folder)
    held = partition_folders(spark, table)
    places = _places(spark, table, written)
    path = spark._jvm.org.apache.hadoop.fs.Path
    for partition, source in written.items():
        _, target = _file_system(spark, places[partition])
        system.mkdirs(target)
        # A partition made just now is empty: all its files come at once, however many they are.
        if partition not in held and _move_folder(spark, source, places[partition]):
            continue
        for name in _files(spark, source):
            if not system.rename(path(f"{source}/{name}"), path(f"{places[partition]}/{name}")):
                raise RuntimeError(f"could not move {source}/{name} to {places[partition]}")
    spark.catalog.refreshTable(table)


def read_partitions(spark: SparkSession, table: str, partitions: Iterable[Partition]) -> DataFrame:
    """All rows of some partitions; only these are read."""
    wanted = F.lit(False)
    for partition in partitions:
        wanted = wanted | _is(partition)
    return spark.table(table).where(wanted).select(*[F.col(f.name).cast(f.dataType) for f in TABLE.fields])


def replace(rows: DataFrame, table: str, seen: dict[Partition, tuple[str, dict]], folder: str, records: int = 0) -> None:
    """Put ``rows`` in the place of the partitions ``seen``, which :func:`look_at` described before they were read.

    All files are written before the first partition changes.  If a partition got new files meanwhile, or
    anything else fails, every partition is as it was before, and the error is raised.
    """
    spark = rows.sparkSession
    _write(rows, folder, records)
    written, changed = _written(spark, folder), []
    if extra := set(written) - set(seen):
        raise ValueError(f"rows of other partitions: {sorted(extra, key=str)}")

    def point(partition: Partition, place: str) -> None:
        text = place.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {_quoted(table)} PARTITION ({_clause(partition)}) SET LOCATION '{text}'")

    def check() -> None:
        for partition, (place, files) in seen.items():
            if _files(spark, place) != files:
                raise RuntimeError(f"partition {partition} of {table} got new files meanwhile; nothing was replaced")

    check()
    try:
        for partition, (place, _) in seen.items():
            target = written.get(partition)
            if target is None:  # no row is left
                target = f"{folder}/{_folder(partition)}"
                system, path = _file_system(spark, target)
                system.mkdirs(path)
            changed.append((partition, place))
            point(partition, target)
        check()
    except Exception:
        for partition, place in changed:
            point(partition, place)
        raise
    finally:
        spark.catalog.refreshTable(table)


def look_at(spark: SparkSession, table: str, partitions: Iterable[Partition] | None = None) -> dict[Partition, tuple[str, dict]]:
    """Place and files of some partitions (those missing are created), or of all."""
    partitions = None if partitions is None else list(partitions)
    places = _places(spark, table, partitions or ())
    return {p: (places[p], _files(spark, places[p])) for p in (places if partitions is None else partitions)}


def compact(spark: SparkSession, table: str, partitions: Iterable[Partition] | None = None,
            target_bytes: int = 1 << 30, folder: str | None = None) -> dict:
    """Rewrite partitions (all by default) as few files of about ``target_bytes``, rows unchanged.

    Partitions that are one file, or none, are left alone.  Returns files before and after.
    """
    seen = {p: v for p, v in look_at(spark, table, partitions).items() if len(v[1]) > 1}
    before = sum(len(files) for _, files in seen.values())
    if not seen:
        return {"rows": 0, "files_before": before, "files_after": before}
    spark.catalog.refreshTable(table)
    rows = read_partitions(spark, table, seen)
    sizes = {p: sum(files.values()) for p, (_, files) in seen.items()}
    count, pieces = rows.count(), {p: -(-size // target_bytes) for p, size in sizes.items()}
    piece = F.lit(0)
    for partition, n in pieces.items():
        if n > 1:
            piece = F.when(_is(partition), F.pmod(F.xxhash64(*READING_COLUMNS), F.lit(n)).cast("int")).otherwise(piece)
    replace(rows.repartition(sum(pieces.values()), *PARTITION_COLUMNS, piece), table, seen,
            folder or f"{table_folder(spark, table)}/_versions/{uuid.uuid4().hex}",
            max(1, math.ceil(target_bytes * count / max(1, sum(sizes.values())))))
    after = sum(len(files) for _, files in look_at(spark, table, seen).values())
    return {"rows": count, "files_before": before, "files_after": after}


def table_folder(spark: SparkSession, table: str) -> str:
    """The folder that the table was created in."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(table)}").collect()
    return next(r["data_type"] for r in rows if r["col_name"] == "Location").rstrip("/")


def replace_days(spark: SparkSession, table: str, fresh: DataFrame, days: list, folder: str | None = None) -> None:
    """Put the rows of ``fresh`` in the place of all readings of some UTC days.

    A reading belongs to the day of its event time, whatever its partition says, so partitions that hold
    such readings are rewritten without them; all others stay untouched.  Rows of ``fresh`` are
    table rows of these days.
    """
    spark.catalog.refreshTable(table)
    chosen = F.col("event_time").isNotNull() & F.to_date("event_time").isin(*[F.lit(d) for d in days])
    span = (F.col("event_time") >= F.lit(f"{min(days)} 00:00:00").cast("timestamp")) & (
        F.col("event_time") < F.date_add(F.lit(max(days)), 1).cast("timestamp"))  # skips row groups by their statistics
    holding = spark.table(table).where(span & chosen).select(*PARTITION_COLUMNS).distinct().collect()
    own = {(d.year, d.month, d.day) for d in days}
    seen = look_at(spark, table, own | {tuple(r) for r in holding})
    spark.catalog.refreshTable(table)
    kept = read_partitions(spark, table, seen).where(~chosen)
    rows = kept.unionByName(fresh.where(chosen).select(*TABLE_COLUMNS))
    replace(rows.hint("rebalance", *PARTITION_COLUMNS), table, seen,
            folder or f"{table_folder(spark, table)}/_versions/{uuid.uuid4().hex}")
