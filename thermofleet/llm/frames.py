"""Spark DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.functions.names import quoted
from thermofleet.llm.arrays import Words, iter_text_chunks

T = TypeVar("T")

_MAX_BUFFERED_COUNTS = 1_000_000


def cache_per_worker(
    spark: SparkSession, build: Callable[..., T], *data: object
) -> Callable[[], T]:
    """Return a getter for use in tasks that computes ``build(*data)`` once per Python worker.

    ``data`` is broadcast, so it must consist of plain values of bounded size.
    """
    broadcast_cache = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        cache = broadcast_cache.value
        if "built" not in cache:
            cache["built"] = build(*cache["data"])
        return cache["built"]

    return get_or_build


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to bounded chunks of whole texts, returning a column of ``return_type``."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in iter_text_chunks(texts)])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on the column.
    return F.arrow_udf(apply, return_type).asNondeterministic()(as_text(text))


def as_text(text: Column | str) -> Column:
    """Cast a text column to string, including an untyped all-null column."""
    return (F.col(text) if isinstance(text, str) else text).cast("string")


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, quoted to handle special characters."""
    return [F.col(quoted(column)) for column in df.drop(*names).columns]


def count_words(
    docs: DataFrame, text: Column | str, tokenize: Callable[[pa.Array], Words]
) -> DataFrame:
    """Return each ``word`` with its ``count``, pre-aggregating within tasks before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by("word", use_threads=False)
        sums = grouped.aggregate([("count", "sum")])
        columns = {"word": sums["word"].cast(pa.string()), "count": sums["count_sum"]}
        return pa.table(columns).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for _, chunk in iter_text_chunks(batch["text"]):
                words = tokenize(chunk)
                counts = np.bincount(words.codes, minlength=len(words.distinct))
                buffer.append(pa.table({"word": words.distinct, "count": counts}))
                if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                    yield from merge_counts(buffer)
                    buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial = docs.select(as_text(text).alias("text")).mapInArrow(
        count, "word string, count long"
    )
    return partial.groupBy("word").agg(F.sum("count").alias("count"))
