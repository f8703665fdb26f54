"""Month and day features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    dayofmonth,
    greatest,
    least,
    lit,
    month,
)

from cratecast.functions.draws import SEED, uniform_draw
from cratecast.functions.weeks import week_start_date
from cratecast.sources.schemas import PAIR

CALENDAR_COLUMNS = ["month", "day"]
WEEKS_IN_SALES_YEAR = 52


def _month_and_day_columns(date_col: Column) -> dict[str, Column]:
    return {"month": month(date_col), "day": dayofmonth(date_col)}


def with_sampled_dates(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add date features to line-panel rows, using the purchase date or, if null, a random day of the row's week."""
    week_start = week_start_date(
        greatest(least("week", lit(WEEKS_IN_SALES_YEAR)), lit(1))
    )
    sampled_date = date_add(
        week_start, (7 * uniform_draw("weekday", *PAIR, "week", seed=seed)).cast("int")
    )
    feature_date = coalesce(col("purchase_date").cast("date"), sampled_date)
    dated_df = rows.withColumns(
        {"week_start": week_start, "feature_date": feature_date}
    )
    return dated_df.withColumns(_month_and_day_columns(col("feature_date")))


def with_week_calendar(rows: DataFrame) -> DataFrame:
    """Add `month` and `day` from the Monday of each cell's week, which avoids leaking the label."""
    return rows.withColumns(_month_and_day_columns(week_start_date(col("week"))))
