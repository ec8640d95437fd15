"""Access relations by name, independent of the underlying storage."""

import os
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.errors import UnknownNameError
from fieldledger.sources.schemas import SCHEMAS, validate_schema

# Database schema of the programme's tables: ``core.x`` and ``x`` refer to the same relation.
SCHEMA_PREFIX = "core."


class Source(ABC):
    """Provides each relation as a DataFrame, validating its schema on first access."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._checked: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return the relation with only its declared columns, in schema order."""
        df = self.as_stored(name)
        declared_columns = SCHEMAS[relation_name(name)].names
        return df if df.columns == declared_columns else df.select(*declared_columns)

    def as_stored(self, name: str) -> DataFrame:
        """Return the relation with all its columns, including undeclared ones."""
        relation = relation_name(name)
        if relation not in self._checked:
            df = self._load(relation)
            validate_schema(relation, df.schema)
            self._checked[relation] = df
        return self._checked[relation]

    def fingerprint(self, *names: str) -> str:
        """Compute a checksum of the given relations in a single scan, independent of row order."""
        hash_dfs = (
            self.table(name).select(F.xxhash64(F.lit(name), F.to_json(F.struct("*"))))
            for name in names
        )
        combined_df = reduce(DataFrame.union, hash_dfs).toDF("hash")
        return "{}:{}".format(
            *combined_df.agg(
                F.count("*"), F.sum(F.col("hash").cast("decimal(38)"))
            ).first()
        )

    @abstractmethod
    def _load(self, relation: str) -> DataFrame:
        """Load a single relation."""


class ParquetSource(Source):
    """Reads from a directory containing one ``<relation>.parquet`` file or subdirectory per relation."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        super().__init__(spark)
        self.folder = os.fspath(folder).rstrip("/")

    def _load(self, relation: str) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.folder}/{relation}.parquet")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            raise UnknownNameError(
                f"{self.folder} does not hold {relation}.parquet"
            ) from exc


class FrameSource(Source):
    """Provides relations from the given DataFrames, with an optional ``fallback`` source for the rest."""

    def __init__(
        self,
        spark: SparkSession,
        frames: Mapping[str, DataFrame],
        fallback: Source | None = None,
    ):
        super().__init__(spark)
        self._frames = dict(frames)
        self._fallback = fallback

    def _load(self, relation: str) -> DataFrame:
        if relation in self._frames:
            return self._frames[relation]
        if self._fallback is None:
            raise UnknownNameError(f"this source does not hold {relation}")
        return self._fallback.as_stored(relation)


SourceLike = Source | str | os.PathLike


def open_source(spark: SparkSession, source: SourceLike) -> Source:
    """Return a ``Source`` unchanged, or wrap a path in a ``ParquetSource``."""
    return source if isinstance(source, Source) else ParquetSource(spark, source)


def relation_name(name: str) -> str:
    """Resolve a possibly schema-qualified name to the unqualified name of a known relation."""
    relation = name.lower().removeprefix(SCHEMA_PREFIX)
    if relation not in SCHEMAS:
        raise UnknownNameError(
            f"unknown relation {name!r}; known are {', '.join(SCHEMAS)}"
        )
    return relation
