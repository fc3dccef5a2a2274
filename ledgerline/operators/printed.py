"""Reports as lines of formatted text.

Money is the exact value rounded half away from zero to two places, with commas between
thousands. Means and deviations are therefore worked out from decimal sums here, not from
their floating point values, which can fall on the wrong side of half a cent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.rounding import ratio_round


def money(amount: Column) -> Column:
    """A decimal amount as ``1,234,567.50``."""
    return F.format_number(F.round(amount, 2), 2)


def mean_money(total: Column, n: Column) -> Column:
    return money(ratio_round(total, n, 2, "half_up", 32))


def exact_deviation(n: Column, total: Column, squares: Column) -> Column:
    """The population standard deviation of amounts with two places, rounded half up at two places.

    ``n * squares - total ** 2`` is the exact variance times n squared. The root taken in
    floating point may be a cent off, so the exact variance decides between neighbours.
    """
    spread = (n.cast("decimal(10,0)") * squares - total * total).cast("decimal(38,4)") * 10000
    cents = F.round(F.sqrt(spread.cast("double")) / n, 0).cast("decimal(18,0)")

    def reaches(half_below: Column) -> Column:
        """Whether the deviation is at least half a cent below this many cents."""
        edge = (2 * half_below - 1) * n.cast("decimal(10,0)")
        return (half_below <= 0) | (4 * spread >= edge * edge)

    exact = F.when(reaches(cents + 1), cents + 1).when(reaches(cents), cents).otherwise(cents - 1)
    return (exact / 100).cast("decimal(20,2)")


def exact_figures(rows: DataFrame, key: str) -> DataFrame:
    """Sums from which means and deviations of the fact table's money columns follow exactly."""
    volume = F.col("total_volume").cast("decimal(38,2)")
    return rows.groupBy(key).agg(
        F.count("total_volume").alias("n"), F.sum(volume).alias("total"), F.sum(volume * volume).alias("squares"),
        F.sum("avg_transaction_value").alias("values"), F.count("avg_transaction_value").alias("n_values"))


def weekly_ranking(report: DataFrame, rows: DataFrame) -> DataFrame:
    joined = report.join(exact_figures(rows, "bank_id"), "bank_id")
    deviation = exact_deviation(F.col("n"), F.col("total"), F.col("squares"))
    return numbered(joined, report.columns, [F.col("volume_rank"), F.col("bank_id")], {
        "total_volume": money(F.col("total_volume")),
        "avg_transaction_value": mean_money(F.col("values"), F.col("n_values")),
        "volume_volatility": money(F.coalesce(deviation, F.lit(0).cast("decimal(20,2)")))})


def customer_segments(report: DataFrame, rows: DataFrame) -> DataFrame:
    joined = report.join(exact_figures(rows, "bank_id"), "bank_id")
    order = [F.col("avg_value_per_customer").desc_nulls_last(), F.col("bank_id")]
    return numbered(joined, report.columns, order, {
        **{c: money(F.col(c)) for c in ("monthly_volume", "avg_value_per_customer", "avg_daily_volume")},
        "avg_individual_transaction": mean_money(F.col("values"), F.col("n_values"))})


def volume_bands(report: DataFrame, rows: DataFrame, window: int = 7) -> DataFrame:
    joined = report.join(exact_figures(rows, "transaction_date").drop("n", "total", "squares"), "transaction_date")
    frame = Window.orderBy("transaction_date").rowsBetween(1 - window, Window.currentRow)  # a row for each day
    volume = F.col("daily_volume").cast("decimal(38,2)")
    n, total, squares = F.count(volume).over(frame), F.sum(volume).over(frame), F.sum(volume * volume).over(frame)
    summed = joined.withColumns({"n": n, "total": total, "squares": squares})
    return numbered(summed, report.columns, [F.col("transaction_date").desc()], {
        "daily_volume": money(F.col("daily_volume")), "seven_day_avg": mean_money(F.col("total"), F.col("n")),
        "seven_day_std": money(exact_deviation(F.col("n"), F.col("total"), F.col("squares"))),
        "avg_transaction_value": mean_money(F.col("values"), F.col("n_values"))})


def comparison(report: DataFrame, rows: DataFrame) -> DataFrame:
    joined = report.join(exact_figures(rows, "bank_id"), "bank_id")
    order = [F.col("total_lifetime_volume").desc_nulls_last(), F.col("bank_id")]
    return numbered(joined, report.columns, order, {
        "total_lifetime_volume": money(F.col("total_lifetime_volume")),
        "avg_daily_volume": mean_money(F.col("total"), F.col("n")),
        "avg_transaction_size": mean_money(F.col("values"), F.col("n_values")),
        "lifetime_value_per_customer": mean_money(F.col("total"), F.col("total_customer_interactions"))})


def numbered(rows: DataFrame, columns: list[str], order: list[Column], formatted: dict[str, Column]) -> DataFrame:
    """``line`` and the report's columns as text: those in ``formatted``, and the others as they are."""
    line = F.row_number().over(Window.orderBy(*order)).cast("int")  # a row for each bank or day
    return rows.select(line.alias("line"), *[formatted.get(c, F.col(c)).cast("string").alias(c) for c in columns])


def as_cells(lines: DataFrame, name: str) -> DataFrame:
    """One row for each line and column."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in lines.columns[1:]])
    return lines.select(F.lit(name).alias("report"), "line", F.inline(cells))


def as_text(lines: DataFrame, separator: str = " | ") -> DataFrame:
    """The printed lines in order under a header, as one partition."""
    columns = lines.columns[1:]
    body = lines.select("line", F.concat_ws(separator, *[F.coalesce(c, F.lit("")) for c in columns]).alias("value"))
    header = lines.sparkSession.createDataFrame([(0, separator.join(columns))], "line int, value string")
    return header.unionByName(body).repartition(1).sortWithinPartitions("line").select("value")
