"""Reading the corpus tables and feeding texts to Arrow-based Python tasks."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Characters of text a Python task keeps as separate strings at one time.
SLICE_CHARS = 4_000_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``data_dir``: one Parquet file or a folder of part files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet (compared without case, as Spark does)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, so that they need no installed copy of it."""
    context = spark.sparkContext
    if getattr(context, "_tripstar_shipped", False):
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="tripstar-code-")) / "tripstar_code.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(package.rglob("*.py")):
            out.write(module, module.relative_to(package.parent))
    context.addPyFile(str(archive))
    context._tripstar_shipped = True


def slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts (null read as empty) in order, in lists of about ``size`` bytes each."""
    kept, held = [], 0
    for value in texts:
        text = value.as_py() or ""
        kept.append(text)
        held += len(text)
        if held >= size:
            yield kept
            kept, held = [], 0
    if kept:
        yield kept


def small_batches(batch: pa.RecordBatch, column: int, size: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in batches whose ``column`` has about ``size`` bytes (a longer value stands alone)."""
    values = batch.column(column)
    if pa.types.is_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values), 8)
    else:
        sizes = pc.binary_length(values)
    part = np.cumsum(sizes.fill_null(0).to_numpy().astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
    for begin, end in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(begin, end - begin)


def add_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], list[pa.Array]],
    added: list[T.StructField],
    keep: list[str] | None = None,
) -> DataFrame:
    """Append columns computed from ``column``, a few million characters at a time.

    The column goes to Python once, and comes back only if it is kept.  ``keep`` names the input columns that go with the result (all of them when
    None); an input column that has the name of an added one is replaced.
    """
    names = {f.name.lower() for f in added}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    fields = [f for f in df.schema.fields if f.name in kept]
    order = [f.name for f in fields]
    chosen = [df[f"`{c}`"] for c in order]
    if column in order:
        at = order.index(column)
    else:
        at = len(order)
        chosen.append(df[f"`{column}`"].alias(fresh_name(df, "input_text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole, at):
                new = compute(batch.column(at))
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(order)], *new], names=[*order, *(f.name for f in added)])

    ship_package(df.sparkSession)
    return df.select(*chosen).mapInArrow(run, T.StructType([*fields, *added]))
