"""Tables that the operators read, and the ones they keep between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.session import broadcast_limit, measured_bytes, work_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from the files, so a lost executor repeats only its
    own tasks, and nothing is computed twice.  Token ids and keys take half the space
    with this compression.
    """
    spark = df.sparkSession
    path = work_folder(spark, f"llm/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_measured(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join with a saved table, which is broadcast only if its measured size is
    within the session's limit; otherwise both sides are shuffled, and adaptive
    execution splits hot keys."""
    if measured_bytes(small) <= broadcast_limit(small.sparkSession):
        return big.join(small.hint("broadcast"), on, how)
    return big.join(small.hint("merge"), on, how)


def with_results(documents: DataFrame, results: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents with the columns of ``results`` (one row per key) added.
    Columns of the same names are replaced; rows without results get NULLs."""
    new = {c.lower() for c in results.columns} - {key.lower()}
    kept = documents.select(*[documents[f"`{c}`"] for c in documents.columns if c.lower() not in new])
    return join_measured(kept, results, key, "left")
