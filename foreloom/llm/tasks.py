"""Run vectorized text functions inside Spark tasks in size-bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import foreloom
from foreloom.sources.folders import Folder, TemporaryFolder
from foreloom.sources.scratch import get_shared_folder

CHUNK_BYTES = 4 * 2**20


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors via the shared folder, so they do not need it installed."""
    package_root = Path(foreloom.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_root.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_root.parent).as_posix(), source.read_bytes()
            )
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    folder.remove_at_exit()
    package_zip = Folder(spark, f"{folder.path}/{Path(folder.path).name}.zip")
    package_zip.write_file(buffer.getvalue())
    spark.sparkContext.addPyFile(package_zip.uri())


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield batch slices of whole texts. A chunk may exceed ``chunk_bytes`` by less than its first text's size."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    boundaries = (np.flatnonzero(np.diff(chunk_ids)) + 1).tolist()
    yield from map(slice, [0, *boundaries], [*boundaries, len(texts)])
    # Python workers are reused across tasks, and any memory they retain counts toward their executor's memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    spark: SparkSession,
    function: Callable[..., Mapping],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    filtered: bool = False,
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the given DDL ``schema`` for each row.

    ``function`` takes Arrow arrays, the first containing non-null texts, and returns a mapping from
    field name to values. It is called once per chunk to bound memory usage.
    Set ``filtered`` if the result is both selected and filtered on, or Spark will evaluate it twice.
    """
    ship_package(spark)
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch.flatten()
            for chunk in iter_chunks(arguments[0], chunk_bytes):
                values = function(*(argument[chunk] for argument in arguments))
                columns = [
                    pa.array(values[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    udf = F.arrow_udf(apply_in_chunks, return_type)
    udf = udf.asNondeterministic() if filtered else udf
    return lambda *columns: udf(
        F.named_struct(
            *chain(*((F.lit(str(i)), column) for i, column in enumerate(columns)))
        )
    )
