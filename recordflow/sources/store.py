"""A store of related Parquet tables that switches versions all at once.

Each load writes every table into a new numbered version folder and only
then creates that folder's commit marker.  Readers use the highest committed
version, so a reader sees either all old tables or all new ones, and a load
that fails or is refused leaves the current version untouched.  Creating the
marker fails if it exists, so two writers cannot commit the same version.

    <store>/v00000001/<table>.parquet
    <store>/v00000001/key_ranges.parquet
    <store>/v00000001/_COMMITTED

Tables with a key are kept in key ranges.  A version lists the folders of its ranges, and
those that did not change stay in the folder of an earlier version.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from recordflow.sources.key_ranges import RANGE_ROWS, KeyRange, write_changed

MARKER = "_COMMITTED"
RANGES = "key_ranges.parquet"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _versions(spark: SparkSession, store: str) -> list[tuple[int, bool]]:
    fs, root, jvm = _fs(spark, store)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER))
            out.append((int(name[1:]), bool(committed)))
    return sorted(out)


def _folder(store: str, number: int) -> str:
    return f"{store.rstrip('/')}/v{number:08d}"


def committed_versions(spark: SparkSession, store: str) -> list[str]:
    """Folders of all committed versions, oldest first."""
    return [_folder(store, n) for n, ok in _versions(spark, store) if ok]


def current_version(spark: SparkSession, store: str) -> str | None:
    """Folder of the highest committed version, or None for an empty store."""
    committed = [n for n, ok in _versions(spark, store) if ok]
    return _folder(store, committed[-1]) if committed else None


def read_store(spark: SparkSession, store: str, names: Iterable[str]) -> dict[str, DataFrame] | None:
    """The tables of the current version, or None when nothing is committed."""
    folder = current_version(spark, store)
    if folder is None:
        return None
    ranges, base = _key_ranges(spark, folder), store.rstrip("/")
    return {n: spark.read.parquet(*([f"{base}/{r.path}" for r in ranges.get(n, [])] or [f"{folder}/{n}.parquet"]))
            for n in names}


def _key_ranges(spark: SparkSession, folder: str | None) -> dict[str, list[KeyRange]]:
    """The key ranges of a version's tables; tables written whole have none."""
    found: dict[str, list[KeyRange]] = {}
    if folder is not None:
        fs, path, _ = _fs(spark, f"{folder}/{RANGES}")
        if fs.exists(path):
            for row in spark.read.parquet(f"{folder}/{RANGES}").collect():  # one row per range
                found.setdefault(row.table_name, []).append(KeyRange(row.low, row.digest, row.path))
    return found


def write_parquet_all(frames: dict[str, DataFrame]) -> None:
    """Write independent DataFrames to new Parquet paths as concurrent Spark jobs.

    Each write is its own job; submitting them together lets small jobs share
    the cluster instead of waiting for each other.  All must succeed.
    """
    if len(frames) <= 1:
        for path, df in frames.items():
            df.write.mode("errorifexists").parquet(path)
        return
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = [pool.submit(df.write.mode("errorifexists").parquet, path)
                   for path, df in frames.items()]
        for f in futures:
            f.result()


def write_version(spark: SparkSession, store: str, tables: dict[str, DataFrame],
                  order: Iterable[Iterable[str]], tag: str | None = None,
                  extra: dict[str, DataFrame] | None = None, keys: dict[str, str] | None = None,
                  range_rows: int = RANGE_ROWS) -> str:
    """Write all tables, level by level in ``order``, into a new version, then commit it.

    ``tag`` is recorded in the commit marker (for example the stream batch that
    produced the version); ``extra`` tables are written alongside.  ``keys`` names the
    key column of tables to keep in key ranges of about ``range_rows`` rows, of which
    only those that differ from the current version are written.
    """
    existing = _versions(spark, store)
    number = (existing[-1][0] + 1) if existing else 1
    folder, keys = _folder(store, number), keys or {}
    known = _key_ranges(spark, current_version(spark, store)) if keys else {}
    ranges: list[tuple] = []
    for level in order:
        level = list(level)
        write_parquet_all({f"{folder}/{name}.parquet": tables[name] for name in level if name not in keys})
        keyed = [name for name in level if name in keys]
        with ThreadPoolExecutor(max_workers=max(1, len(keyed))) as pool:
            written = pool.map(lambda name: write_changed(tables[name], keys[name], store.rstrip("/"), f"v{number:08d}/{name}.parquet",
                                                          known.get(name, []), range_rows), keyed)
            ranges += [(name, *r) for name, own in zip(keyed, written) for r in own]
    if ranges:
        (spark.createDataFrame(ranges, "table_name string, low bigint, digest string, path string").coalesce(1)
         .write.parquet(f"{folder}/{RANGES}"))
    write_parquet_all({f"{folder}/{name}.parquet": df for name, df in (extra or {}).items()})
    fs, _, jvm = _fs(spark, folder)
    stream = fs.create(jvm.org.apache.hadoop.fs.Path(folder, MARKER), False)
    if tag is not None:
        stream.write(bytearray(tag.encode("utf-8")))
    stream.close()
    return folder


def version_tag(spark: SparkSession, folder: str) -> str | None:
    """The tag written in a committed version's marker, if any."""
    fs, _, jvm = _fs(spark, folder)
    marker = jvm.org.apache.hadoop.fs.Path(folder, MARKER)
    if not fs.exists(marker):
        return None
    stream = fs.open(marker)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return line or None
