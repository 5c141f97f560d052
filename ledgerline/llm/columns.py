"""Small column helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of characters outside ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    return F.array_remove(F.split(text_or_empty(text), SPACE), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def unit_hash(*parts: Column) -> Column:
    """A reproducible draw in the open interval (0, 1) from the hash of the given columns."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + F.lit(0.5)) * F.lit(2.0**-53)


def with_results(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Add result columns; an input column of the same name (in any case) gives way."""
    taken = {name.lower() for name in results}
    kept = [F.col(f"`{name}`") for name in df.columns if name.lower() not in taken]
    return df.select(*kept, *[column.alias(name) for name, column in results.items()])


def sets_aside(*names: str) -> Callable:
    """Let an operator use these column names inside: input columns so named (in any case) step aside and come back."""

    def guard(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            clashing = [name for name in docs.columns if name.lower() in names]
            # Longer than every name there is, so these are free.
            aside = {name: f"{max(docs.columns, key=len)}_{n}" for n, name in enumerate(clashing)}
            result = operator(docs.withColumnsRenamed(aside), *args, **options)
            return result.withColumnsRenamed({free: name for name, free in aside.items()})
        return run

    return guard


BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 500


def send_small_batches(spark: SparkSession) -> None:
    """Let Spark hand Python at most 500 rows at a time.

    Documents are long rows. Spark's usual 10,000 of them take hundreds of
    megabytes in every task, several times over on the way to Python and back.
    """
    if not 0 < int(spark.conf.get(BATCH_CONF)) <= BATCH_ROWS:
        spark.conf.set(BATCH_CONF, str(BATCH_ROWS))
