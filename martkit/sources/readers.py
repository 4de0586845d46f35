"""Source readers with schema enforcement."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.schemas import ALL_SOURCES
from martkit.settings import file_signature

# Inferred schema and row count of each source file version read in this
# process, keyed by path and checked against the file's current signature.
_SOURCE_CACHE: dict[str, tuple[tuple, T.StructType, dict]] = {}


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it with another type."""


def conform(df: DataFrame, schema: T.StructType, name: str = "source") -> DataFrame:
    """Select the declared columns in declared order, failing on any mismatch.

    Extra columns are dropped by the projection, so the scan reads only the
    declared ones.  Types must match exactly: no silent casts.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name!r}")
        elif actual[f.name] != f.dataType:
            problems.append(
                f"column {f.name!r} is {actual[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_source(
    spark: SparkSession, location: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read source ``name`` from a folder of Parquet files or from the catalog.

    ``location`` is either a folder holding ``<name>.parquet`` or the prefix
    ``catalog:`` followed by a database name.  The declared schema of ``name``
    is enforced unless another ``schema`` is given.
    """
    declared = schema if schema is not None else ALL_SOURCES[name]
    if location.startswith("catalog:"):
        db = location[len("catalog:"):]
        df = spark.table(f"{db}.{name}" if db else name)
    else:
        df = _read_parquet(spark, f"{location.rstrip('/')}/{name}.parquet")
    return conform(df, declared, name)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, reusing the schema inferred for the same file version."""
    sig = file_signature(spark, path)
    cached = _SOURCE_CACHE.get(path)
    if sig is not None and cached is not None and cached[0] == sig:
        return spark.read.schema(cached[1]).parquet(path)
    df = spark.read.parquet(path)
    if sig is not None:
        _SOURCE_CACHE[path] = (sig, df.schema, {})
    return df


def source_row_count(spark: SparkSession, location: str, name: str) -> int:
    """Row count of a Parquet source, counted once per file version."""
    path = f"{location.rstrip('/')}/{name}.parquet"
    sig = file_signature(spark, path)
    cached = _SOURCE_CACHE.get(path)
    if sig is None or cached is None or cached[0] != sig:
        _read_parquet(spark, path)
        cached = _SOURCE_CACHE.get(path)
    if cached is None:
        return spark.read.parquet(path).count()
    if "rows" not in cached[2]:
        cached[2]["rows"] = spark.read.schema(cached[1]).parquet(path).count()
    return cached[2]["rows"]


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV seed with an explicit schema, values kept as written.

    Quoted commas and doubled quotes are honoured, leading and trailing
    spaces are kept, ``True``/``False`` parse as booleans and ISO timestamps
    with a ``T`` parse as zone-less timestamps.  A malformed row fails.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


@dataclass
class SourceSet:
    """Lazily read sources of one location, each read at most once per set.

    Jobs that use a source in several branches take it from here so that the
    plan has one scan per source and Spark can reuse its exchanges.
    """

    spark: SparkSession
    location: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.location, name)
        return self._cache[name]

    def relation(self, name: str) -> str:
        """SQL that reads the declared columns of a source, checked like the source."""
        columns = ", ".join(f"`{c}`" for c in self[name].columns)
        if self.location.startswith("catalog:"):
            db = self.location[len("catalog:"):]
            return f"(SELECT {columns} FROM {f'`{db}`.`{name}`' if db else f'`{name}`'})"
        path = f"{self.location.rstrip('/')}/{name}.parquet".replace("`", "``")
        return f"(SELECT {columns} FROM parquet.`{path}`)"

    def rows(self, name: str) -> int | DataFrame:
        """Row count of a source (counted once per file version), or the
        source itself when it lives in the catalog."""
        if self.location.startswith("catalog:"):
            return self[name]
        return source_row_count(self.spark, self.location, name)
