"""Streaming jobs over stored movements: weekly arrivals at enterprises and quick resales by farms.

Movements can arrive years late and none may be dropped, so neither job uses a watermark.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from droveway import schemas
from droveway.analytics.flows import with_heads
from droveway.frames.grouping import summarize
from droveway.frames.joins import checkpoint_and_lookup, lookup
from droveway.frames.scratch import checkpoint_and_measure
from droveway.functions.livestock import sum_of_heads
from droveway.schemas import DATE, INT, LONG
from droveway.sources.store import Output
from droveway.streaming.job import StreamJob, get_latest_revisions


class WeeklyArrivalStream(StreamJob):
    """Aggregates arrivals per enterprise and week in streaming state, and upserts the weeks each batch updates."""

    output_mode = "update"
    _KEY = ["enterprise_id", "week_start"]
    _WEEKS = schemas.schema(
        enterprise_id=LONG,
        week_start=DATE,
        movements=LONG,
        heads=LONG,
        largest_lot=LONG,
        batch_no=LONG,
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return summarize(
            with_heads(stream_df).filter(
                "move_date IS NOT NULL AND dest_enterprise_id IS NOT NULL"
            ),
            [
                "dest_enterprise_id AS enterprise_id",
                "trunc(move_date, 'week') AS week_start",
            ],
            movements="count(*)",
            heads=sum_of_heads(),
            largest_lot="max(heads)",
        )

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.save(
            self.revision("weeks", batch_df, self._KEY, batch_id), self.label(batch_id)
        )

    def totals(self, enterprises_df: DataFrame) -> DataFrame:
        """Return the current weekly totals with each enterprise's registered name."""
        weekly_df = get_latest_revisions(
            self.store.appended("weeks", self._WEEKS), self._KEY
        )
        return weekly_df.join(enterprises_df, "enterprise_id", "left").selectExpr(
            "enterprise_id",
            "week_start",
            "site_name",
            "movements",
            "heads",
            "largest_lot",
        )


class QuickResaleStream(StreamJob):
    """Flags departures from a farm at most ``days`` after other animals arrived there. Handles out-of-order input.

    Departures and daily arrival totals are stored in tables partitioned by season. Each batch computes flags for its
    own departures and for the stored ones that its arrivals affect, and scans only the partitions near its dates.
    The join is on daily aggregates rather than individual movements, so a very busy farm costs no more per movement
    than any other.
    """

    _SEASON_DAYS = 182
    _ARRIVALS = schemas.schema(
        farm_id=LONG, arrived_on=DATE, season=LONG, arrivals=LONG, heads=LONG
    )
    _DEPARTURES = schemas.schema(
        movement_id=LONG,
        farm_id=LONG,
        move_date=DATE,
        returns=INT,
        heads=LONG,
        span=LONG,
        season=LONG,
    )
    _FLAGS = schemas.schema(
        movement_id=LONG,
        farm_id=LONG,
        move_date=DATE,
        arrivals=LONG,
        heads_in=LONG,
        days_held=INT,
        batch_no=LONG,
    )

    def __init__(self, spark: SparkSession, base_dir: str, days: int = 7):
        super().__init__(spark, base_dir)
        self.days = days

    def transform(self, stream_df: DataFrame) -> DataFrame:
        dated_df = with_heads(stream_df).filter("move_date IS NOT NULL")
        return dated_df.selectExpr(
            "movement_id", "move_date", "origin_farm_id", "dest_farm_id", "heads"
        )

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        season_range_expr = (
            f"array({self._season(-self.days)}, {self._season(self.days)})"
        )
        batch_df, ranges_json = checkpoint_and_measure(
            batch_df, f"to_json(collect_set({season_range_expr}))"
        )
        seasons = sorted(
            {
                season
                for first, last in json.loads(ranges_json)
                for season in range(first, last + 1)
            }
        )
        arrivals_df = summarize(
            batch_df.filter("dest_farm_id IS NOT NULL"),
            [
                "dest_farm_id AS farm_id",
                "move_date AS arrived_on",
                f"{self._season()} AS season",
            ],
            arrivals="count(*)",
            heads=sum_of_heads(),
        )
        departures_df = batch_df.filter("origin_farm_id IS NOT NULL").selectExpr(
            "movement_id",
            "origin_farm_id AS farm_id",
            "move_date",
            "int(origin_farm_id <=> dest_farm_id) AS returns",
            "heads",
            f"{self._span('move_date')} AS span",
            f"{self._season()} AS season",
        )
        stored_df = self._in_seasons("departures", self._DEPARTURES, seasons)
        with self.store.new_version(self.label(batch_id)) as write_tables:
            new = write_tables(
                {
                    "arrivals": Output(arrivals_df, "season"),
                    "departures": Output(departures_df, "season"),
                }
            )
            bins_df = self._by_span(new["arrivals"]).select("farm_id", "span")
            affected_df = new["departures"].unionByName(
                checkpoint_and_lookup(stored_df, bins_df, bins_df.columns, "left_semi")
            )
            flags_df = self._flags(
                affected_df,
                self._in_seasons("arrivals", self._ARRIVALS, seasons).union(
                    new["arrivals"]
                ),
            )
            write_tables(self.revision("flags", flags_df, ["movement_id"], batch_id))

    def flags(self) -> DataFrame:
        """Return flagged departures with their preceding arrival count, head count and days since the last arrival."""
        return get_latest_revisions(
            self.store.appended("flags", self._FLAGS), ["movement_id"]
        )

    def _season(self, offset_days: int = 0) -> str:
        return f"floor((unix_date(move_date) + {offset_days}) / {self._SEASON_DAYS})"

    def _in_seasons(
        self, name: str, schema: StructType, seasons: list[int]
    ) -> DataFrame:
        stored_df = self.store.appended(name, schema, pruned_by="season")
        return stored_df.filter(stored_df.season.isin(seasons))

    def _span(self, date_expr: str) -> str:
        """Return SQL for a date's range-join bin, sized so that an arrival affects departures in at most two bins."""
        return f"floor(unix_date({date_expr}) / {self.days + 1})"

    def _by_span(self, arrivals_df: DataFrame) -> DataFrame:
        first_bin = self._span("arrived_on")
        last_bin = self._span(f"date_add(arrived_on, {self.days})")
        return arrivals_df.selectExpr(
            "*", f"explode(sequence({first_bin}, {last_bin})) AS span"
        )

    def _flags(self, departures_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
        farm_days_df = departures_df.select("farm_id", "span", "move_date").distinct()
        pairs_df = checkpoint_and_lookup(
            self._by_span(arrivals_df), farm_days_df, ["farm_id", "span"], "inner"
        ).selectExpr("*", "datediff(move_date, arrived_on) AS held")
        recent_arrivals_df = summarize(
            pairs_df.filter(f"held BETWEEN 0 AND {self.days}"),
            ["farm_id", "move_date"],
            arrivals="sum(arrivals)",
            heads_in=sum_of_heads(),
            same_day="sum(IF(held = 0, arrivals, 0))",
            days_since="min(nullif(held, 0))",
        )
        # A movement from a farm to itself is included in that day's arrivals, so subtract it from its own totals.
        return (
            lookup(departures_df, recent_arrivals_df, ["farm_id", "move_date"], "inner")
            .filter("arrivals > returns")
            .selectExpr(
                "movement_id",
                "farm_id",
                "move_date",
                "arrivals - returns AS arrivals",
                "heads_in - returns * heads AS heads_in",
                "IF(same_day > returns, 0, days_since) AS days_held",
            )
        )
