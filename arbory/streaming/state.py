"""State of a streaming job: keyed tables stored in layers, and logs.

A micro-batch writes only the rows that it changes, as a new layer on top of the older ones. A reader takes
each key's row from the newest layer that has it. Layers are merged when a new one reaches half the size of
the one below it, so there are few of them, and a row is rewritten about as often as the state doubles.

A batch becomes visible when its commit is written: one small file that lists the layers of every table. A batch
that is tried again writes the same folders again, and one that was committed is skipped. Merged layers are removed one
batch later, so a reader may go on with the version that it found. Only folders written by the same run are removed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts of a large layer; a look-up reads only those that its keys fall into.
BUCKETS = 64
#: A layer of fewer rows is a single file.
SMALL_LAYER = 100_000

_COMMIT = "batch_id bigint, layers array<struct<name:string,path:string,n_rows:bigint>>"
Layer = tuple[str, str, int]  # table, folder, rows


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``. Large layers are dealt to buckets of the key, or ordered by ``ordered_by``."""

    schema: str
    key: str
    ordered_by: str | None = None


class LayeredStore:
    """The tables of a streaming job under ``root``."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, KeyedTable]):
        self.spark, self.root, self.tables = spark, root.rstrip("/"), tables
        self.batch_id: int | None = None
        self.layers: list[Layer] = []
        self._writing, self._serial = -1, 0
        self._made: list[str] = []
        self._markers: list[str] = []
        self._before: list[Layer] = []
        self.refresh()

    def refresh(self) -> LayeredStore:
        """Go to the newest committed version."""
        try:
            last = self.spark.read.schema(_COMMIT).parquet(f"{self.root}/_commits").agg(F.max(F.struct("batch_id", "layers")).alias("c")).first()["c"]
        except Exception as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            last = None
        self.batch_id, self.layers = (last["batch_id"], [tuple(x) for x in last["layers"]]) if last else (None, [])
        return self

    def begin(self, batch_id: int) -> bool:
        """Start a batch on the newest committed version; False if this batch has been committed before."""
        self.refresh()
        if self.batch_id is not None and self.batch_id >= batch_id:
            return False
        self._before, self._writing, self._serial = list(self.layers), batch_id, 0
        return True

    def has_rows(self, name: str) -> bool:
        return bool(self._of(name))

    def _of(self, name: str) -> list[Layer]:
        return [x for x in self.layers if x[0] == name]

    def _rows(self, layers: list[Layer], where=None) -> DataFrame:
        """All rows of some layers of one table, with the ``layer`` they are from."""
        table = self.tables[layers[0][0]]
        parts = []
        for i, (_, path, _) in enumerate(layers):
            part = self.spark.read.schema(f"{table.schema}, bucket int").parquet(path)
            parts.append((part if where is None else part.filter(where)).withColumn("layer", F.lit(i)))
        return reduce(DataFrame.unionByName, parts)

    def _newest(self, layers: list[Layer], where=None) -> DataFrame:
        key = self.tables[layers[0][0]].key
        rows = self._rows(layers, where)
        if len(layers) == 1:
            return rows.drop("bucket", "layer")
        values = [c for c in rows.columns if c not in (key, "bucket", "layer")]
        return rows.groupBy(key).agg(F.max_by(F.struct(*values), "layer").alias("r")).select(key, "r.*")

    def read(self, name: str) -> DataFrame:
        """The whole table."""
        layers = self._of(name)
        return self._newest(layers) if layers else self.spark.createDataFrame([], self.tables[name].schema)

    def look_up(self, name: str, keys: DataFrame) -> DataFrame:
        """The rows of a table whose key is in the single column of the written table ``keys``."""
        layers, (column,) = self._of(name), keys.columns
        if not layers:
            return self.read(name)
        wanted = keys.select(F.col(column).alias("wanted"))
        # At most BUCKETS numbers.
        buckets = [r[0] for r in wanted.select(_bucket("wanted")).distinct().collect()]
        rows = self._newest(layers, F.col("bucket").isin(buckets))
        return rows.join(wanted, F.col(self.tables[name].key) == F.col("wanted"), "left_semi")

    def starting_with(self, name: str, beginnings: list[str]) -> DataFrame:
        """Rows of an ordered table that start with one of the strings, among them rows that newer layers replace."""
        column = F.col(self.tables[name].ordered_by)
        layers = self._of(name)
        if not layers or not beginnings:
            return self.spark.createDataFrame([], self.tables[name].schema)
        return self._rows(layers, reduce(lambda a, b: a | b, [column.startswith(b) for b in beginnings])).drop("bucket", "layer")

    def put(self, name: str, rows: DataFrame) -> None:
        """Insert the rows of a written table, or replace those with the same key."""
        layers = self._of(name)
        n_rows = rows.count()
        if n_rows:
            layers.append(self._write(name, rows, n_rows))
        while len(layers) > 1 and 2 * layers[-1][2] >= layers[-2][2]:
            merged = self._newest(layers[-2:])
            layers[-2:] = [self._write(name, merged, layers[-2][2] + layers[-1][2])]
        self.layers = [x for x in self.layers if x[0] != name] + layers

    def _write(self, name: str, rows: DataFrame, most_rows: int) -> Layer:
        """Write a layer of at most ``most_rows`` rows."""
        table, path = self.tables[name], f"{self.root}/{name}/layer-{self._writing}-{self._serial}"
        self._serial += 1
        rows = rows.withColumn("bucket", _bucket(table.key))
        if most_rows < SMALL_LAYER:
            rows.coalesce(1).write.mode("overwrite").parquet(path)
        elif table.ordered_by:
            rows.repartitionByRange(table.ordered_by).sortWithinPartitions(table.ordered_by).write.mode("overwrite").parquet(path)
        else:
            rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        self._made.append(path)
        return name, path, self.spark.read.parquet(path).count()

    def log(self, name: str, rows: DataFrame) -> DataFrame:
        """Add the batch's rows to a log; returns them as written."""
        path = f"{self.root}/{name}/batch_id={self._writing}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def read_log(self, name: str, after: int = -1) -> DataFrame:
        """The rows of all committed batches above ``after``, with their ``batch_id``."""
        if self.batch_id is None:
            raise ValueError(f"no committed batch of {name}")
        rows = self.spark.read.parquet(f"{self.root}/{name}").withColumn("batch_id", F.col("batch_id").cast("bigint"))
        return rows.filter((F.col("batch_id") > after) & (F.col("batch_id") <= self.batch_id))

    def commit(self) -> None:
        """Make the batch visible, and remove what neither this version nor the one before it needs."""
        marker = f"{self.root}/_commits/b={self._writing}"
        self.spark.createDataFrame([(self._writing, self.layers)], _COMMIT).coalesce(1).write.mode("overwrite").parquet(marker)
        self.batch_id = self._writing
        self._markers.append(marker)
        needed = {path for _, path, _ in self.layers + self._before}
        old = [p for p in self._made if p not in needed] + self._markers[:-2]
        for path in old:
            self._remove(path)
        self._made = [p for p in self._made if p in needed]
        self._markers = self._markers[-2:]

    def _remove(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def _bucket(column: str):
    return F.pmod(F.xxhash64(F.col(column)), F.lit(BUCKETS)).cast("int").alias("bucket")
