"""Utilities for applying a fitted model to a text column in Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.filesystem import FileSystem
from tillhouse.llm.columns import sanitize_text
from tillhouse.scratch import ScratchDir

# A task's working memory is a small multiple of one slice, or of one text if that is longer.
SLICE_BYTES = 2 * 2**20
ROW_OVERHEAD_BYTES = 512

TextBatchFunction = Callable[[pa.Array], dict[str, pa.Array | np.ndarray]]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so that Python workers can import it even where it is not installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(resources.files(package), package):
            archive.writestr(name, source)
    path = ScratchDir(spark).new_path(package) + ".zip"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast ``model`` to the workers. Its size must be bounded by its parameters."""
    ship_library(spark)
    return spark.sparkContext.broadcast(model)


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``slice_bytes`` each, without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def with_text_features(
    docs: DataFrame,
    text_column: Column | str,
    batch_fn: TextBatchFunction,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to each slice of texts, without a shuffle."""
    fields = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(fields)
    broadcast_fn = share(docs.sparkSession, batch_fn)

    @F.arrow_udf(fields)
    def compute_features(texts: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in slice_by_bytes(texts, slice_bytes):
            chunks.append(
                records(**broadcast_fn.value(texts[row_slice])).cast(arrow_type)
            )
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(chunks)

    features = compute_features(sanitize_text(text_column))
    return docs.withColumns({name: features[name] for name in fields.names})


def records(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def build_list_array(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
