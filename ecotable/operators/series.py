"""Per-series row windows that stay bounded on very long series.

Lags and look-back windows count rows, ordered within a series.  A window
over a whole series puts that series in one task, so a series is cut into
chunks of consecutive ranks; the last ``k`` rows of each chunk are copied
into the next chunk as context.  Each chunk is then windowed on its own and
the context rows are dropped, which gives exactly the values of one window
over the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecotable.operators.ranking import bucketed_rank

DEFAULT_CHUNK_ROWS = 200_000


def rank_in_series(
    df: DataFrame, series_cols: Sequence[str], time_col: str, rank_col: str = "row_rank",
    count_col: str | None = None,
) -> DataFrame:
    """1-based position of each row in its series by time (monthly range buckets)."""
    bucket = F.date_trunc("month", F.col(time_col))
    return bucketed_rank(df, series_cols, [time_col], bucket, rank_col, count_col)


def with_context(df: DataFrame, rank_col: str, k: int, chunk_rows: int) -> DataFrame:
    """Chunk id per row plus copies of each chunk's last ``k`` rows as context of the next."""
    if k > chunk_rows:
        raise ValueError("look-back longer than a chunk")
    chunk = F.floor((F.col(rank_col) - 1) / F.lit(chunk_rows)).cast("long")
    own = df.withColumn("__chunk", chunk).withColumn("__context", F.lit(False))
    tail = (
        own.where(F.pmod(F.col(rank_col) - 1, F.lit(chunk_rows)) >= F.lit(chunk_rows - k))
        .withColumn("__chunk", F.col("__chunk") + 1)
        .withColumn("__context", F.lit(True))
    )
    return own.unionByName(tail)


def add_lags(
    df: DataFrame,
    series_cols: Sequence[str],
    rank_col: str,
    lags: dict[str, tuple[str, int]],
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``name = value of column c at the k-th previous row`` for each ``name: (c, k)``."""
    k_max = max(k for _, k in lags.values())
    chunked = with_context(df, rank_col, k_max, chunk_rows)
    w = Window.partitionBy(*series_cols, "__chunk").orderBy(rank_col)
    out = chunked.withColumns({name: F.lag(F.col(c), k).over(w) for name, (c, k) in lags.items()})
    return out.where(~F.col("__context")).drop("__chunk", "__context")


def add_lookback(
    df: DataFrame,
    series_cols: Sequence[str],
    rank_col: str,
    value_cols: Sequence[str],
    k: int,
    out_col: str = "window",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add the previous ``k`` rows' ``value_cols`` as an oldest-first array of arrays."""
    chunked = with_context(df, rank_col, k, chunk_rows)
    w = Window.partitionBy(*series_cols, "__chunk").orderBy(rank_col).rowsBetween(-k, -1)
    step = F.array(*[F.col(c).cast("double") for c in value_cols])
    out = chunked.withColumn(out_col, F.collect_list(step).over(w))
    return out.where(~F.col("__context")).drop("__chunk", "__context")


def chronological_split(
    df: DataFrame, series_cols: Sequence[str], time_col: str, train: float = 0.8, validation: float = 0.1
) -> DataFrame:
    """Split each series by time: rank <= floor(train n) is train, then validation, then test."""
    ranked = rank_in_series(df, series_cols, time_col, "__r", "__n")
    split = (
        F.when(F.col("__r") <= floor_share(F.col("__n"), train), F.lit("train"))
        .when(F.col("__r") <= floor_share(F.col("__n"), train + validation), F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return ranked.withColumn("split", split).drop("__r", "__n")


def floor_share(n: Column, share: float, scale: int = 1_000_000) -> Column:
    """floor(share * n) in exact decimal arithmetic, so 0.8 * 10 is exactly 8."""
    numerator = (n.cast("long") * F.lit(int(round(share * scale)))).cast("decimal(38,0)")
    return F.floor(numerator / F.lit(scale)).cast("long")


def any_null(cols: Sequence[Column | str]) -> Column:
    """True when any of the columns is NULL."""
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    out = cs[0].isNull()
    for c in cs[1:]:
        out = out | c.isNull()
    return out
