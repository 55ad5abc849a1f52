"""Corpus schema conventions and helpers shared by all operators.

A corpus has an integer ``doc_id`` column and a ``text`` column. Both are nullable, and duplicate rows
are allowed. A null text is treated as empty, and null ids sort last. Reporting operators ignore extra
columns, and filters pass them through unchanged regardless of their names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foreloom.sources.tables import get_table_path

_MAX_ID = 2**63 - 1
_SAMPLE_HASH_RANGE = 2**40


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from a data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def id_sort_key(column: str = "doc_id") -> Column:
    """Return the sort key used to pick the first of several rows. Null ids sort last."""
    return F.coalesce(F.col(column).cast("long"), F.lit(_MAX_ID))


def row_key() -> Column:
    """Build the ``row`` join key, which matches results to documents even when ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64(sanitize_text()).alias("text_hash")).alias(
        "row"
    )


def join_row_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join results, one per `row_key`, to documents, nesting the original columns in a ``document`` struct."""
    keyed_df = docs.select(row_key(), F.struct("*").alias("document"))
    # Only fully duplicated rows share a key. Salting cannot separate them, but AQE splits the skewed partitions.
    return keyed_df.join(results, "row", how)


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given deterministic fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Reduce 0/1 labels to one boolean ``label`` per ``doc_id``, ignoring nulls and ids with conflicting labels."""
    votes = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg(F.col(column).cast("int")).alias("vote"))
    )
    return votes.filter("vote IN (0, 1)").selectExpr("doc_id", "vote = 1 AS label")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows for model fitting, independent of row order and partitioning."""
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_HASH_RANGE))
    # Downsample first to keep the final sort and limit small, regardless of the partition count.
    fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.filter(row_hash < fraction * _SAMPLE_HASH_RANGE)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )
