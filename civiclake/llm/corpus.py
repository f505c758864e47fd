"""Input for corpus queries: a folder containing the `documents`, `labels` and `pages` Parquet tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Corpus:
    """Reader for the corpus tables. Caps the session's Arrow batches at 4 MiB unless a size is already configured.

    Spark's default suits narrow rows; with full documents it uses hundreds of megabytes per Python worker.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
            spark.conf.set(_BATCH_BYTES_SETTING, str(4 << 20))

    @property
    def documents(self) -> DataFrame:
        """The documents table: doc_id, text, lang, source, n_chars."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """The labels table: doc_id, quality, toxic. Ratings are 0 or 1 and cover a subset of the documents."""
        return self._read("labels")

    @property
    def pages(self) -> DataFrame:
        """The pages table: page_id, url, html."""
        return self._read("pages")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def aggregate_ratings(labels: DataFrame) -> DataFrame:
    """Return one row per rated `doc_id`, `good` if all its quality ratings are positive. Ignore null ids and ratings."""
    rated_df = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    return rated_df.groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))


def sample_training_rows(df: DataFrame, sample_size: int, *keys: str) -> DataFrame:
    """Sample at most `sample_size` rows by hashing `keys`, so the result is deterministic across runs and retries."""
    return (
        prefilter_by_hash(df, sample_size, *keys)
        .orderBy(F.xxhash64(*keys), *keys)
        .limit(sample_size)
    )


def prefilter_by_hash(df: DataFrame, sample_size: int, *keys: str) -> DataFrame:
    """Keep the rows with the smallest key hashes: about twice `sample_size` distinct keys, regardless of input size.

    A sort and limit alone would send `sample_size` rows from every partition to a single task.
    """
    key_hash = F.xxhash64(*keys)
    distinct_count = df.agg(F.approx_count_distinct(key_hash)).first()[0]
    hash_range = (1 << 64) * (2 * sample_size + 64) // max(distinct_count, 1)
    return df.filter(key_hash <= min(hash_range, 1 << 64) - (1 << 63) - 1)
