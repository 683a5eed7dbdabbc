"""Stored dimension table with support for incremental merges of new activity."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, date_sub, lit, unix_date

from tradespan import operators as ops
from tradespan.rules import (
    CLOSED,
    END_OF_TIME,
    MIN_GAP_DAYS,
    OPEN,
    PERIOD_COLUMNS,
    SHOP,
)
from tradespan.sources.stored import StoredTable, partition_by_days, partition_by_hash
from tradespan.workspace import Scratch, materialize


class StoredDimension:
    """The dimension table at ``path``. Current periods are partitioned by shop hash, historical ones by ``valid_to``.

    In-order activity only changes current periods, so historical ones are not rewritten. Open periods also store
    their ``last_active`` date, which is all the state a merge needs, so it never rescans earlier activity.
    ``sums=["active_days"]`` adds a trading day count, which is only accurate if no two batches share a day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_gap_days: int = MIN_GAP_DAYS,
        sums: Sequence[str] = (),
    ) -> None:
        ops.check_threshold(min_gap_days)
        partition_expr = f"if(valid_to = DATE '{END_OF_TIME}', -1 - {partition_by_hash(spark, 'shop_id')}, {partition_by_days(spark, 'valid_to')})"
        self.table = StoredTable(spark, path, partition_expr)
        self.table.require_built_with(min_gap_days=min_gap_days)
        self.min_gap_days = min_gap_days
        self._sums = sums

    def periods(self) -> DataFrame:
        """Read the current version of the dimension."""
        return self.table.read().select(*SHOP, *PERIOD_COLUMNS)

    def rebuild(self, activity: DataFrame, **progress: Any) -> None:
        """Rebuild the dimension from ``activity``, overwriting the table."""
        periods = ops.spell_periods(self._spells(activity), sums=self._sums)
        self.table.replace(periods, min_gap_days=self.min_gap_days, **progress)

    def add_activity(self, activity: DataFrame, **progress: Any) -> None:
        """Merge new or late-arriving rows. Periods ending ``min_gap_days`` or more before the earliest are not read."""
        if not self.table.exists:
            self.rebuild(activity, **progress)
            return
        with Scratch(activity.sparkSession):
            spells = materialize(self._spells(activity))
            min_epoch_day = spells.agg(unix_date(F.min("first_day"))).first()[0] or 0
            cutoff = date_from_unix_date(lit(min_epoch_day - self.min_gap_days))
            recent = (
                self.table.read()
                .filter(col("valid_to") > cutoff)
                .join(spells, "shop_id", "left_semi")
            )
            # A closed period spanning the cutoff follows a spell that was not read. Add a placeholder for that spell's
            # last day. No new activity is close enough to extend it, so it stays unchanged and is not written.
            prior_day = date_sub("valid_from", 1)
            placeholder = {
                "status": lit(OPEN),
                "valid_from": prior_day,
                "valid_to": prior_day,
                "last_active": prior_day,
            }
            existing = recent.union(
                recent.filter(
                    (col("status") == CLOSED) & (prior_day <= cutoff)
                ).withColumns(placeholder)
            )
            extended = ops.extend_history(
                existing, spells, SHOP, self.min_gap_days, self._sums
            )
            self.table.swap(
                existing, extended, min_gap_days=self.min_gap_days, **progress
            )

    def restate(self, shops: DataFrame, blocks: DataFrame, **progress: Any) -> None:
        """Rebuild the periods of ``shops`` from their full set of day ``blocks``. Shops with no blocks are removed."""
        periods = ops.spell_periods(
            ops.merge_spans(blocks, SHOP, self.min_gap_days, sums=self._sums),
            sums=self._sums,
        )
        self.table.swap(
            self.table.read().join(shops, "shop_id", "left_semi"), periods, **progress
        )

    def _spells(self, activity: DataFrame) -> DataFrame:
        return ops.activity_spells(activity, min_gap_days=self.min_gap_days)
