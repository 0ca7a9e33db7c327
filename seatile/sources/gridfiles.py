"""Decoding gridded source files (one file per period of a cube) into rows on the executors.

Files are listed and read by Spark's ``binaryFile`` source, so each task receives whole files and no
file passes through the driver. A decoder turns one file's bytes into its axes and, per variable, either an
array or its shape and an iterator over horizontal slices. Each time and level becomes one Arrow batch with a
row per cell (``mapInArrow``), so beyond the packed file a task holds a single slice.

The built-in decoder reads NumPy ``.npz`` cubes. A NetCDF decoder can be passed in by callers whose
cluster has a NetCDF library installed; none is bundled.

An ``.npz`` cube holds:

* ``time``: datetime64 values (any unit), one per time step;
* ``lat`` and ``lon``: the two axes, float64;
* ``depth`` (optional): level depths in metres; without it the variables have no level axis;
* ``j`` and ``i`` (optional): the grid indices of the axes when the file covers part of a larger grid
  (default 0..n-1);
* one array per variable, shaped (time, depth, lat, lon) or (time, lat, lon).

Missing values (NaN) become NULL.
"""

from __future__ import annotations

import io
import math
import sys
import zipfile
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The decoding functions run in Python workers; ship them by value so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DecodedFile = dict
Decoder = Callable[[bytes, tuple[str, ...]], DecodedFile]


class UnknownGridVariableError(KeyError):
    """Raised on the executors when a file lacks a requested variable."""


def decode_npz(content: bytes, variables: tuple[str, ...]) -> DecodedFile:
    """The axes of one ``.npz`` cube and, per variable, an iterator over its horizontal slices.

    A variable is unpacked as it is read, one time and level after another, so it is never held whole.
    Fails on a variable the file lacks.
    """
    import numpy as np

    archive = zipfile.ZipFile(io.BytesIO(content))
    names = {name.removesuffix(".npy") for name in archive.namelist()}
    missing = [v for v in variables if v not in names]
    if missing:
        raise UnknownGridVariableError(f"file lacks variables: {', '.join(missing)}")

    def axis(name: str, kind: str):
        with archive.open(f"{name}.npy") as member:
            return np.lib.format.read_array(member).astype(kind)

    def slices(name: str) -> tuple[tuple[int, ...], Iterator]:
        member = archive.open(f"{name}.npy")
        version = np.lib.format.read_magic(member)
        read_header = np.lib.format.read_array_header_1_0 if version == (1, 0) else np.lib.format.read_array_header_2_0
        shape, by_column, kind = read_header(member)
        if by_column:
            with archive.open(f"{name}.npy") as whole:
                values = np.lib.format.read_array(whole)
            return shape, iter(values.reshape(-1, *shape[-2:]))
        size = shape[-2] * shape[-1]
        n = math.prod(shape[:-2])
        return shape, (np.frombuffer(member.read(size * kind.itemsize), kind).reshape(shape[-2:]) for _ in range(n))

    return {
        "time": axis("time", "datetime64[us]").astype("int64"),
        "lat": axis("lat", "float64"),
        "lon": axis("lon", "float64"),
        "depth": axis("depth", "float64") if "depth" in names else None,
        "j": axis("j", "int32") if "j" in names else None,
        "i": axis("i", "int32") if "i" in names else None,
        **{v: slices(v) for v in variables},
    }


def _slices_of(values, name: str, expected: tuple[int, ...], source_file: str) -> Iterator:
    """The horizontal slices of a decoded variable, given as an array or as a shape and an iterator."""
    shape, slices = values if isinstance(values, tuple) else (values.shape, iter(values.reshape(-1, *values.shape[-2:])))
    if tuple(shape) != expected and (tuple(shape) != (expected[0], *expected[2:]) or expected[1] != 1):
        raise ValueError(f"{source_file}: variable {name} has shape {tuple(shape)}, axes give {expected}")
    return slices


def _batches(decoded: DecodedFile, variables: tuple[str, ...], source_file: str) -> Iterator:
    """One Arrow batch per time and level: the cells of that slice, longitude fastest."""
    import numpy as np
    import pyarrow as pa

    times, lat, lon, depth = decoded["time"], decoded["lat"], decoded["lon"], decoded["depth"]
    shape = (len(times), 1 if depth is None else len(depth), len(lat), len(lon))
    n = shape[2] * shape[3]
    if not n:
        return
    rows = np.arange(shape[2], dtype="int32") if decoded["j"] is None else decoded["j"]
    columns = np.arange(shape[3], dtype="int32") if decoded["i"] is None else decoded["i"]
    cells = {
        "j": pa.array(np.repeat(rows, shape[3])), "i": pa.array(np.tile(columns, shape[2])),
        "lon": pa.array(np.tile(lon, shape[2])), "lat": pa.array(np.repeat(lat, shape[3])),
    }
    slices = [_slices_of(decoded[v], v, shape, source_file) for v in variables]
    for time in times:
        for level in range(shape[1]):
            values = [next(s).astype("float32").ravel() for s in slices]
            yield pa.record_batch({
                "time": pa.array(np.full(n, time), pa.timestamp("us", tz="UTC")),
                "depth_idx": np.full(n, -1 if depth is None else level, dtype="int64"),
                "depth": pa.nulls(n, pa.float64()) if depth is None else np.full(n, depth[level]),
                **cells,
                **{v: pa.array(x, mask=np.isnan(x)) for v, x in zip(variables, values)},
                "source_file": pa.array([source_file]).take(pa.array(np.zeros(n, dtype="int8"))),
            })


def grid_rows_schema(variables: tuple[str, ...]) -> str:
    var_cols = "".join(f", `{v}` FLOAT" for v in variables)
    return (
        "time TIMESTAMP, depth_idx BIGINT, depth DOUBLE, j INT, i INT, lon DOUBLE, lat DOUBLE"
        f"{var_cols}, source_file STRING"
    )


def grid_ingest(
    spark: SparkSession,
    path: str,
    variables: tuple[str, ...] | list[str],
    decoder: Decoder = decode_npz,
    glob: str = "*.npz",
) -> DataFrame:
    """Rows ``time, depth_idx, depth, j, i, lon, lat, <variables>, source_file`` of every file.

    ``path`` is a folder (searched recursively) of gridded files matching ``glob``. Only the named
    variables are decoded. No file gives no rows; a file without a named variable fails the job.
    Files without a level axis give ``depth_idx`` -1 and a NULL depth.
    """
    variables = tuple(variables)
    if not variables:
        raise ValueError("grid_ingest needs at least one variable")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.col("path"), F.col("content"))
    )

    def decode_batches(batches: Iterator) -> Iterator:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for p, content in zip(paths, contents):
                name = p.rsplit("/", 1)[-1]
                yield from _batches(decoder(content, variables), variables, name)

    return files.mapInArrow(decode_batches, grid_rows_schema(variables))
