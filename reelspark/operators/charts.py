"""The small tables behind charts.

Each recipe reduces a (possibly huge) DataFrame to a chart-sized table on the
cluster; only that table is ever collected.  Recipes drop rows that are NULL
(or NaN) in the columns they use and accept empty input.

Defaults: 20 equal-width bins, whiskers at 1.5 x IQR, "low cardinality" is at
most 20 values, "numeric-looking" is at least 90 % of non-null values, an id
column is named ``id`` or ends in ``_id``, and ties break on the key, ascending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelspark.functions.text import strip_space
from reelspark.operators.ordering import top_n

# Column names charted as dates when they hold text.
DATE_NAMES = ("release_date", "date", "created_at", "updated_at")
# A decimal number: sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
NUMERIC_SHARE = 0.9
CATEGORY_MAX_VALUES = 20
HISTOGRAM_MIN_VALUES = 15
_FLOATING = (T.FloatType, T.DoubleType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_id_column(name: str) -> bool:
    return name == "id" or name.endswith("_id")


def _present(df: DataFrame, col: str) -> Column:
    """Not NULL, and not NaN for floating columns."""
    c = F.col(col)
    if isinstance(df.schema[col].dataType, _FLOATING):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def drop_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows that are NULL or NaN in the charted columns only."""
    cond = F.lit(True)
    for col in cols:
        cond = cond & _present(df, col)
    return df.where(cond)


# --- typing and profiling ---------------------------------------------------

def _as_timestamp(v: Column) -> Column:
    return F.when(v.rlike(DATE_TIME_PATTERN),
                  F.coalesce(F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")),
                             F.try_to_timestamp(v, F.lit("yyyy-MM-dd"))))


def _as_number(v: Column) -> Column:
    return F.when(v.rlike(NUMBER_PATTERN), v.try_cast("double"))


def coercion_profile(df: DataFrame, cols: list[str], date_names=DATE_NAMES,
                     numeric_share: float = NUMERIC_SHARE) -> DataFrame:
    """Per text column: the chart type it coerces to and non-null counts before and after.

    Values are stripped of white space.  Date-named columns become timestamps;
    others become doubles when at least ``numeric_share`` of their non-null
    values are numbers (a column with no values at all counts as numeric);
    the rest stay text.  One pass computes
    the counts for every candidate type, then the type is chosen per column.
    """
    aggs = []
    for col in cols:
        v = strip_space(F.col(col))
        aggs += [F.count(F.col(col)).alias(f"{col}__before"),
                 F.count(_as_number(v)).alias(f"{col}__number"),
                 F.count(_as_timestamp(v)).alias(f"{col}__stamp")]
    counts = df.agg(*aggs)
    rows = []
    for col in cols:
        before, number, stamp = (F.col(f"{col}__{k}") for k in ("before", "number", "stamp"))
        if col in date_names:
            kind, after = F.lit("timestamp"), stamp
        else:
            numeric = number >= F.lit(numeric_share) * before
            kind = F.when(numeric, "double").otherwise("string")
            after = F.when(numeric, number).otherwise(before)
        rows.append(F.struct(F.lit(col).alias("column_name"), kind.alias("coerced_type"),
                             before.alias("non_null_before"), after.alias("non_null_after")))
    return counts.select(F.inline(F.array(*rows)))


def coerce_types(df: DataFrame, cols: list[str], date_names=DATE_NAMES,
                 numeric_share: float = NUMERIC_SHARE) -> DataFrame:
    """Cast text columns to the chart types :func:`coercion_profile` picks; failures become NULL.

    The decision needs one small aggregate (one row) on the driver, because
    the output schema depends on it.
    """
    decided = {r["column_name"]: r["coerced_type"]
               for r in coercion_profile(df, cols, date_names, numeric_share).collect()}
    out = []
    for c in df.columns:
        if c not in decided:
            out.append(F.col(c))
            continue
        v = strip_space(F.col(c))
        kind = decided[c]
        value = _as_timestamp(v) if kind == "timestamp" else _as_number(v) if kind == "double" else v
        out.append(value.alias(c))
    return df.select(*out)


def _role(df: DataFrame, col: str, distinct: Column) -> Column:
    dtype = df.schema[col].dataType
    if is_id_column(col):
        return F.lit("id")
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit("date")
    if isinstance(dtype, _NUMERIC):
        return F.lit("numeric")
    return F.when(distinct <= CATEGORY_MAX_VALUES, "category").otherwise("text")


def profile_columns(df: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Each column's distinct non-null count, chart role and histogram fitness.

    With ``approx_rsd`` the counts are HyperLogLog++ estimates with that
    relative standard deviation (one small sketch per column and task instead
    of a shuffle of every distinct value).
    """
    cols = df.columns
    if approx_rsd is None:
        counted = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in cols])
        name = "distinct_values"
    else:
        counted = df.agg(*[F.approx_count_distinct(F.col(c), approx_rsd).cast("double").alias(c)
                           for c in cols])
        name = "distinct_estimate"
    rows = []
    for c in cols:
        distinct = F.col(c)
        role = _role(df, c, distinct)
        rows.append(F.struct(F.lit(c).alias("column_name"), distinct.alias(name), role.alias("role"),
                             ((role == "numeric") & (distinct >= HISTOGRAM_MIN_VALUES)).alias("histogram_ok")))
    return counted.select(F.inline(F.array(*rows)))


# --- single figures and trends ----------------------------------------------

def kpi(df: DataFrame, metric: str | None = None, count_name: str = "rows",
        total_name: str = "total") -> DataFrame:
    """One row: the row count, and the metric's total when a metric is given."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    if metric:
        aggs.append(F.sum(metric).alias(total_name))
    return df.agg(*aggs)


def time_trend(df: DataFrame, date_col: str, metric: str | None = None, span_days: int = 90,
               count_name: str = "rows", mean_name: str = "mean") -> DataFrame:
    """Count (and the metric's mean) per period: month when dates span more than ``span_days``, else day.

    Rows are first reduced to one row per day (bounded by the number of
    distinct dates, whatever the row count); the span is read off that small
    table with a window, and days are then rolled up into periods.
    """
    dated = df.where(F.col(date_col).isNotNull())
    value = F.col(metric).cast("double") if metric else F.lit(None).cast("double")
    daily = dated.groupBy(F.col(date_col).cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"), F.count(value).alias("_cnt"))
    everything = Window.partitionBy()
    span = F.datediff(F.max("day").over(everything), F.min("day").over(everything))
    period = F.when(span > span_days, F.trunc("day", "month")).otherwise(F.col("day"))
    periods = daily.select(period.alias("period"), "_n", "_sum", "_cnt").groupBy("period").agg(
        F.sum("_n").alias(count_name), (F.sum("_sum") / F.sum("_cnt")).alias(mean_name))
    return periods if metric else periods.drop(mean_name)


# --- categories -------------------------------------------------------------

def rank_categories(df: DataFrame, cat: str, metric: str, agg: str = "sum", n: int = 20,
                    bottom: bool = False) -> DataFrame:
    """The top (or bottom) ``n`` categories by the metric's sum or mean; ties by category."""
    func = {"sum": F.sum, "mean": F.avg}[agg]
    per_cat = (df.groupBy(F.col(cat).alias("category")).agg(func(metric).cast("double").alias("value"))
               .where(F.col("value").isNotNull()))
    order = [F.col("value").asc() if bottom else F.col("value").desc(), F.col("category").asc()]
    return top_n(per_cat, order, n).select(F.col("rank").cast("int").alias("rank"), "category", "value")


def top_keys(df: DataFrame, col: str, key: str, n: int) -> DataFrame:
    """The ``n`` values of ``col`` held by the most distinct ``key`` values (ties by value).

    The result has at most ``n`` rows, so it is safe to broadcast.
    """
    counted = df.select(col, key).distinct().groupBy(col).agg(F.count(F.lit(1)).alias("_k"))
    return top_n(counted, [F.col("_k").desc(), F.col(col).asc()], n, rank_col=None).select(col)


def compare_categories(df: DataFrame, cat: str, hue: str | None, key: str, metric: str, n: int = 20,
                       max_hue: int = 6) -> DataFrame:
    """Per category and hue: distinct keys and the metric's mean, for the top categories and hues.

    Without a hue, categories are compared as a whole.

    ``df`` holds one row per (key, cat); the hue is a property of the key.
    Only the ``n`` categories and ``max_hue`` hues with the most distinct keys
    are kept; both key sets are at most n rows, so they are broadcast.
    """
    kept = df.join(F.broadcast(top_keys(df, cat, key, n)), cat, "left_semi")
    if hue:
        kept = kept.join(F.broadcast(top_keys(df, hue, key, max_hue)), hue, "left_semi")
    return kept.groupBy(cat, *([hue] if hue else [])).agg(F.count_distinct(key).alias("keys"),
                                      F.avg(F.col(metric).cast("double")).alias("mean"))


def scatter_sample(df: DataFrame, x: str, y: str, key: str, n: int = 1000) -> DataFrame:
    """At most ``n`` points of two metrics, the same ones on every run.

    Points are ranked by the MD5 of the key's text (then the key), a
    reproducible pseudo-random order; each task keeps only its best ``n``.
    """
    present = drop_missing(df, [x, y])
    order = [F.md5(F.col(key).cast("string")), F.col(key)]
    return present.orderBy(*order).limit(n).select(key, x, y)


def regression_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """n, least-squares slope and intercept of y on x, and Pearson correlation.

    Uses Spark's numerically stable (co)variance aggregates.  Slope,
    intercept and correlation are NULL when x is constant or n < 2, and the
    correlation also when y is constant.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    present = df.where(xs.isNotNull() & ys.isNotNull())
    stats = present.agg(F.count(F.lit(1)).alias("n"), F.covar_samp(xs, ys).alias("c"),
                        F.var_samp(xs).alias("vx"), F.var_samp(ys).alias("vy"),
                        F.avg(xs).alias("mx"), F.avg(ys).alias("my"))
    has_x = F.col("vx") > 0
    slope = F.when(has_x, F.col("c") / F.col("vx"))
    return stats.select(
        "n", slope.alias("slope"),
        F.when(has_x, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(has_x & (F.col("vy") > 0), F.col("c") / F.sqrt(F.col("vx") * F.col("vy"))).alias("correlation"))


# --- distributions ----------------------------------------------------------

class ChartRefused(ValueError):
    """The requested chart does not fit the column."""


def histogram(df: DataFrame, col: str, bins: int = 20, min_distinct: int = HISTOGRAM_MIN_VALUES) -> DataFrame:
    """Equal-width bin counts of a numeric column, empty bins included.

    Refused for id columns and for columns with fewer than ``min_distinct``
    distinct values.  Bin b holds lo + (b-1)w <= x < lo + bw, the maximum in the
    last bin.  Needs two tiny driver reads: whether ``min_distinct`` distinct
    values exist (stops as soon as they are found) and the range.
    """
    if is_id_column(col):
        raise ChartRefused(f"{col} is an id column")
    values = drop_missing(df, [col]).select(F.col(col).cast("double").alias("x"))
    if values.distinct().limit(min_distinct).count() < min_distinct:
        raise ChartRefused(f"{col} has fewer than {min_distinct} distinct values")
    lo, hi = values.agg(F.min("x"), F.max("x")).first()
    width = (hi - lo) / bins
    near = F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).cast("int") + 1
    # The division can round across an edge, so the edges themselves decide.
    near = (F.when(F.col("x") >= F.lit(lo) + near * F.lit(width), near + 1)
            .when(F.col("x") < F.lit(lo) + (near - 1) * F.lit(width), near - 1).otherwise(near))
    bin_of = F.greatest(F.lit(1), F.least(near, F.lit(bins)))
    counts = values.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    spark = df.sparkSession
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return frame.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def box_stats(df: DataFrame, col: str, by: str | None = None, whisker: float = 1.5) -> DataFrame:
    """Exact quartiles, whiskers and outlier counts of ``col`` per ``by``, or over all rows.

    Rows are first counted per (group, value), a partial aggregate whose size is
    bounded by the distinct values, so a group holding a third of all rows
    costs no more than any other.  Quartiles are continuous (linear between
    order statistics) from ``percentile`` with those counts as frequencies;
    fences and whiskers are then read off the same compact table.
    """
    values = drop_missing(df, [col])
    counted = values.groupBy((F.col(by) if by else F.lit(0)).alias("_g"), F.col(col).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"))
    quart = counted.groupBy("_g").agg(
        F.sum("_c").alias("n"),
        F.percentile(F.col("_v"), [0.25, 0.5, 0.75], F.col("_c")).alias("_q"))
    quart = quart.select("_g", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fenced = quart.select("*", (F.col("q1") - whisker * iqr).alias("_lo"), (F.col("q3") + whisker * iqr).alias("_hi"))
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    whiskers = counted.join(fenced.select("_g", "_lo", "_hi"), "_g").groupBy("_g").agg(
        F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("_c")).otherwise(0)).alias("outliers"))
    return quart.join(whiskers, "_g").select(
        *([F.col("_g").alias(by)] if by else []), "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("outliers").cast("bigint").alias("outliers"))


def approx_box_stats(df: DataFrame, col: str, by: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per group from mergeable quantile sketches, plus the exact count.

    Each quartile is a value of the group whose rank is within n / accuracy of
    the exact rank.
    """
    values = drop_missing(df, [col])
    q = values.groupBy(F.col(by)).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(col).cast("double"), [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"))


def composition_shares(df: DataFrame, base: str, part: str, metric: str | None = None) -> DataFrame:
    """Per base and part: the count (or metric total) and its share of the base; shares sum to 1.

    The window that totals each base runs over the aggregated table, one row
    per (base, part).
    """
    present = drop_missing(df, [base, part] + ([metric] if metric else []))
    value = F.sum(F.col(metric).cast("double")) if metric else F.count(F.lit(1))
    grouped = present.groupBy(base, part).agg(value.alias("value"))
    total = F.sum("value").over(Window.partitionBy(base))
    return grouped.withColumn("share", F.col("value").cast("double") / total)


def contingency_table(df: DataFrame, row: str, col: str, values: list, names: list[str] | None = None,
                      key: str | None = None, metric: str | None = None) -> DataFrame:
    """Two-way table: per ``row`` value, one count column per listed ``col`` value (0 where none).

    With ``metric`` the cells hold its mean instead, null where there is no value.

    Written as conditional counts in one grouped aggregate, so the column set
    is fixed up front and no pivot discovery job is needed.  With ``key`` the
    cells count distinct keys.
    """
    names = names or [str(v) for v in values]
    present = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    cells = []
    for v, name in zip(values, names):
        hit = F.col(col) == F.lit(v)
        if metric:
            cells.append(F.avg(F.when(hit, F.col(metric).cast("double"))).alias(name))
            continue
        cells.append((F.count_distinct(F.when(hit, F.col(key))) if key else F.count_if(hit)).alias(name))
    return present.groupBy(row).agg(*cells)


def row_to_bars(one_row: DataFrame, metrics: list[str]) -> DataFrame:
    """Turn one row of figures into (metric, value) rows ordered by value, NULL last."""
    cast = one_row.select(*[F.col(m).cast("double").alias(m) for m in metrics])
    long = cast.unpivot([], metrics, "metric", "value")
    return long.orderBy(F.col("value").desc_nulls_last(), F.col("metric"))
