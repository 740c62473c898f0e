"""Column profiles of raw observation rows.

Every field is profiled as text, never parsed.  Columns are the normalised
observation header names, stacked across files.  Field values that pandas
reads as missing (the list below) count as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.session import persist_small
from stationlake.sources.exports import ExportCatalog, field

# Field texts that count as missing values, matched exactly.
MISSING_WORDS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]
HEAD = 32  # characters of a value that are counted as they are
DEFAULT_FRACTION = 0.1
DEFAULT_SEED = 42
PROFILE_STATS = ["count", "unique", "top", "freq"]


def keyed_sample(file_name: Column, line_no: Column, fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Repeatable sample predicate: the first 8 hex digits of
    ``md5("seed:file:line")`` read as an unsigned number are below
    ``fraction * 2**32``.  It depends only on the row's key, never on
    partitioning, and a larger fraction keeps a superset."""
    if fraction >= 1:
        return F.lit(True)
    text = F.concat(F.lit(f"{seed}:"), file_name, F.lit(":"), line_no.cast("string"))
    bucket = F.conv(F.substring(F.md5(text.cast("binary")), 1, 8), 16, 10).cast("long")
    return bucket < F.lit(float(fraction) * 4294967296.0)


def profile_cells(catalog: ExportCatalog, sample: tuple[float, int] | None = None) -> DataFrame:
    """Unpivoted observation fields: ``source_file, line_no, column_name,
    value`` with missing words as NULL (one row per field)."""
    lines = catalog.observation_lines(only_usable=True)
    if sample is not None:
        fraction, seed = sample
        lines = lines.where(keyed_sample(F.col("source_file"), F.col("line_no"), fraction, seed))
    cells = lines.select(
        "source_file",
        "line_no",
        "fields",
        F.posexplode("obs_names").alias("pos", "column_name"),
    )
    value = field(F.col("fields"), (F.col("pos") + 1).cast("int"))
    value = F.when(~F.coalesce(value.isin(MISSING_WORDS), F.lit(False)), value)
    return cells.select("source_file", "line_no", "column_name", value.alias("value"))


def profile_columns_from_cells(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """count, unique, top (most frequent, smallest on ties) and freq per column.

    Values are counted by their first characters and, where longer, a digest, with
    map-side combining, so long texts are not shuffled and neither a hot value nor a
    column of all-distinct values lands in one task.  The text of a long winner is
    looked up afterwards, among the values that begin like it."""
    value = F.col("value")
    long = F.char_length(value) > HEAD
    digest = F.unhex(F.md5(value.cast("binary")))
    heads = cells.where(value.isNotNull()).withColumns({"head": F.left(value, F.lit(HEAD)), "digest": F.when(long, digest)})
    counted = heads.groupBy("column_name", "head", "digest").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct((-F.col("n")).alias("k"), "head", F.col("digest").isNotNull().alias("long"))
    stats = counted.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"), F.min(order).alias("best")
    )
    stats = persist_small(stats.select("column_name", "count", "unique", (-F.col("best.k")).alias("freq"), "best.head", "best.long"))
    winners = stats.where("long").select("column_name", "head", "freq")
    if winners.isEmpty():
        stats = stats.withColumn("top", F.col("head"))
    else:
        alike = heads.where("digest IS NOT NULL").join(F.broadcast(winners), ["column_name", "head"])  # a row per column
        texts = alike.groupBy("column_name", "freq", "digest").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("value"))
        texts = texts.where("n = freq").groupBy("column_name").agg(F.min("value").alias("text"))
        stats = stats.join(texts, "column_name", "left").withColumn("top", F.coalesce("text", "head"))
    out = columns.join(stats, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
        "top",
        F.col("freq").cast("long").alias("freq"),
    )


def profiled_columns(catalog: ExportCatalog) -> DataFrame:
    """Every normalised observation column name of the usable files."""
    return catalog.usable_files().select(F.explode("obs_names").alias("column_name")).distinct()


def profile_columns(catalog: ExportCatalog) -> DataFrame:
    return profile_columns_from_cells(profile_cells(catalog), profiled_columns(catalog))


def sample_profile(catalog: ExportCatalog, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    return profile_columns_from_cells(
        profile_cells(catalog, (fraction, seed)), profiled_columns(catalog)
    )


def approx_profile_columns(catalog: ExportCatalog, rsd: float = 0.005) -> DataFrame:
    """Exact non-NULL counts and HyperLogLog distinct counts per column.

    Only one small sketch per column and partition is shuffled.  At
    ``rsd = 0.005`` a 5% error is ten standard errors away; small counts are
    close to exact.  The estimate is clamped to ``[min(1, count), count]``.
    """
    cells = profile_cells(catalog)
    stats = cells.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.approx_count_distinct("value", rsd).alias("approx"),
    )
    out = profiled_columns(catalog).join(stats, "column_name", "left")
    count = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    approx = F.least(F.greatest(F.coalesce(F.col("approx"), F.lit(0)), F.least(count, F.lit(1))), count)
    return out.select("column_name", count.alias("count"), approx.cast("double").alias("approx_unique"))


def sampled_rows(catalog: ExportCatalog, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keys of the sampled observation rows."""
    lines = catalog.observation_lines(only_usable=True)
    return lines.where(keyed_sample(F.col("source_file"), F.col("line_no"), fraction, seed)).select(
        "source_file", "line_no"
    )


def wide_profile(profile: DataFrame, columns: list[str]) -> DataFrame:
    """The profile transposed: a ``stat`` column, then one column per input
    column (the layout of the written profile file).  ``columns`` is the
    (small) list of profiled column names."""
    spark = profile.sparkSession
    as_text = profile.select(
        "column_name",
        F.col("count").cast("string").alias("count"),
        F.col("unique").cast("string").alias("unique"),
        "top",
        F.col("freq").cast("string").alias("freq"),
    )
    long = as_text.select(
        "column_name",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).alias("v")) for s in PROFILE_STATS])
        ).alias("e"),
    ).select("column_name", "e.stat", "e.v")
    wide = long.groupBy("stat").pivot("column_name", columns).agg(F.first("v"))
    order = spark.createDataFrame([(s, i) for i, s in enumerate(PROFILE_STATS)], "stat string, i int")
    return wide.join(F.broadcast(order), "stat").orderBy("i").drop("i")
