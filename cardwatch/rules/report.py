"""Build the fraud report: run all rules and keep the highest-priority stage per passport and event time."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.times import midnight
from cardwatch.operators.joins import skew_join, materialize_for_size_stats
from cardwatch.operators.unions import labelled_union
from cardwatch.rules import labels
from cardwatch.rules.cities import (
    CITY_WINDOW,
    CARD_TIME_KEY,
    city_hits,
    find_conflict_times,
)
from cardwatch.rules.documents import document_hits
from cardwatch.rules.guessing import GUESSING_REJECTIONS, GUESSING_WINDOW, guessing_hits
from cardwatch.schemas import ALERT, OPERATION
from cardwatch.session import run_concurrently

# In priority order. Passport and contract alerts share the stage after these.
STAGE_LABELS = [labels.AMOUNT_GUESSING, labels.DIFFERENT_CITIES]
RULE_NAMES = ["amount_guessing", "different_cities", "passport_contract"]
# Business key of an alert in the mart. The alert type is deliberately excluded.
ALERT_KEY = ["event_dt", "passport"]


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds and options for the fraud rules.

    `stay_blocked` keeps a passport blocked after its blacklist date. `one_day_only` cuts a report off at
    the end of its business date; otherwise a late re-run also reports the days loaded since.
    """

    guessing_window: timedelta = GUESSING_WINDOW
    guessing_rejections: int = GUESSING_REJECTIONS
    city_window: timedelta = CITY_WINDOW
    stay_blocked: bool = False
    one_day_only: bool = False

    @property
    def look_back(self) -> timedelta:
        """The lookback period. Operations at least this long before the report date starts cannot affect the report."""
        return max(2 * self.guessing_window, self.city_window)

    def first_day_needed(self, day: date) -> date:
        """Return the earliest date whose operations can affect the report for `day`."""
        return day + timedelta(days=(-self.look_back).days)


DEFAULT_SETTINGS = RuleSettings()


@dataclass(frozen=True)
class Screening:
    """Applies the fraud rules to operations from the business date `day` onwards."""

    operations: DataFrame
    terminals: DataFrame
    blacklist: DataFrame
    holders: DataFrame
    day: date
    settings: RuleSettings = DEFAULT_SETTINGS

    def alerts(self) -> DataFrame:
        """Return the report rows: all candidates from the highest-priority stage per event time and passport."""
        top_priority_alerts = self._candidates().filter(
            F.col("passport").isNull() | (F.col("stage") == F.col("winning_stage"))
        )
        return top_priority_alerts.select(
            *ALERT.names, F.lit(self.day).alias("report_dt")
        )

    def suppressed(self) -> DataFrame:
        """Return the alerts suppressed by a higher-priority stage, with that stage's label."""
        suppressed_alerts = self._candidates().filter(
            F.col("passport").isNotNull() & (F.col("stage") > F.col("winning_stage"))
        )
        winning_type = F.element_at(F.lit(STAGE_LABELS), F.col("winning_stage"))
        return suppressed_alerts.select(
            *ALERT_KEY, "event_type", winning_type.alias("winning_type")
        ).distinct()

    def hits(self) -> DataFrame:
        """Return the operations flagged by each rule, with its `rule_name`. May contain duplicates."""
        return labelled_union(
            self._run_rules(city_hits, OPERATION.names), "rule_name", OPERATION.names
        )

    def flagged_moments(self) -> DataFrame:
        """Return the `card_num` and `trans_date` of all `hits`, which is cheaper than computing the full rows."""
        return labelled_union(
            self._run_rules(find_conflict_times, CARD_TIME_KEY),
            "rule_name",
            CARD_TIME_KEY,
        )

    def _run_rules(
        self, city_rule: Callable[..., DataFrame], columns: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Run the rules concurrently and return their hits by rule name, with at least the given `columns`."""
        operations, day, settings = self.operations, self.day, self.settings
        last_day = day if settings.one_day_only else None
        if last_day:
            operations = operations.filter(
                F.col("trans_date") < midnight(last_day + timedelta(days=1))
            )
        projected = operations.select(*columns)
        results = run_concurrently(
            operations.sparkSession,
            lambda: guessing_hits(
                operations, day, settings.guessing_window, settings.guessing_rejections
            ),
            lambda: city_rule(operations, self.terminals, day, settings.city_window),
            lambda: document_hits(
                projected,
                self.holders,
                self.blacklist,
                day,
                settings.stay_blocked,
                last_day,
            ),
        )
        return dict(zip(RULE_NAMES, results, strict=True))

    def _candidates(self) -> DataFrame:
        guessing, cities, documents = self._run_rules(
            find_conflict_times, CARD_TIME_KEY
        ).values()
        hits_by_label = {
            labels.AMOUNT_GUESSING: guessing,
            labels.DIFFERENT_CITIES: cities,
        }
        contacts = self.holders.select(
            "card_num", F.col("passport_num").alias("passport"), "fio", "phone"
        )
        card_hits = materialize_for_size_stats(
            labelled_union(hits_by_label, "event_type", CARD_TIME_KEY), contacts
        )
        hits_with_contacts = skew_join(card_hits, contacts, ["card_num"])
        alert_cols = [F.col("trans_date").alias("event_dt"), *ALERT.names[1:]]
        stage_position = F.array_position(F.lit(STAGE_LABELS), F.col("event_type"))
        return (
            hits_with_contacts.select(*alert_cols)
            .union(documents.select(*alert_cols))
            .distinct()
            .withColumn(
                "stage",
                F.when(stage_position > 0, stage_position)
                .otherwise(len(STAGE_LABELS) + 1)
                .cast("int"),
            )
            .withColumn(
                "winning_stage", F.min("stage").over(Window.partitionBy(*ALERT_KEY))
            )
        )
