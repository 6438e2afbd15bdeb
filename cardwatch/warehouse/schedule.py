"""The rotating schedule of business dates used for trial runs of the daily job."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.neighbours import with_neighbours
from cardwatch.schemas import LOAD_PLAN
from cardwatch.sources.feeds import format_file_date
from cardwatch.sources.literals import create_local_df, create_empty_df
from cardwatch.warehouse.store import Warehouse

# Dates used to initialize an empty plan.
DEFAULT_PLAN_DAYS = (date(2021, 3, 1), date(2021, 3, 2), date(2021, 3, 3))


def get_planned_days(plan: DataFrame) -> list[date]:
    """Return the plan's distinct business dates in ascending order."""
    return sorted(row.date_op for row in plan.select("date_op").distinct().collect())


def rotate_plan(plan: DataFrame) -> DataFrame:
    """Assign each row the next row's date, wrapping around so the last row gets the first date."""
    plan_with_next = with_neighbours(
        plan, [], ["id"], F.shiftright("id", 10), ["date_op"], {"next": 1}
    )
    first_date = plan.select(F.min_by("date_op", "id")).scalar()
    return plan_with_next.select(
        "id", F.coalesce("next.date_op", first_date).alias("date_op")
    )


class LoadPlan:
    """The persisted load plan. The row with the lowest id holds the next date to process."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.table = warehouse.side_table("load_plan", LOAD_PLAN)

    def advance(self) -> None:
        """Rotate the plan by one run, or initialize it with the default dates if it is empty."""
        plan = self.table.read()
        initial_plan = (
            create_local_df(
                self.spark, enumerate(DEFAULT_PLAN_DAYS, start=1), LOAD_PLAN
            )
            if plan.isEmpty()
            else None
        )
        self.table.replace(rotate_plan(plan) if initial_plan is None else initial_plan)

    def reset(self) -> None:
        """Clear the plan so the next trial run starts from the first date."""
        self.table.replace(create_empty_df(self.spark, LOAD_PLAN))

    def describe(self) -> DataFrame:
        """Return the plan with each date's `file_stamp` and an `is_next` flag on the next date to process."""
        first_id = self.table.read().select(F.min("id")).scalar()
        return self.table.read().withColumns(
            {
                "file_stamp": format_file_date("date_op"),
                "is_next": F.col("id") == first_id,
            }
        )

    def next_day(self) -> date:
        return self.table.read().select(F.min_by("date_op", "id")).first()[0]
