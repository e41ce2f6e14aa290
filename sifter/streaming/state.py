"""What streams remember from batch to batch, by key, in Spark's state store.

A batch looks up only the keys that it brings, so its cost doesn't grow with
history, and a restart finds the state of the last finished batch.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keyed state of any kind needs the store that lives on disk. A provider chosen for the session stays."""
    if not spark.conf.get(PROVIDER_CONF, ""):
        spark.conf.set(PROVIDER_CONF, ROCKS_DB)


class FirstOfKey(StatefulProcessor):
    """Lets the first row of each key pass, once; among rows that come together that is the one earliest by ``received_at``."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "seen boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if not self.seen.exists():
            self.seen.update((True,))
            yield min(rows, key=lambda row: row.received_at)

    def close(self) -> None:
        pass


def first_runs(deliveries: DataFrame) -> DataFrame:
    """The stream ``deliveries`` (run_id, received_at, ...) without those of runs that came before."""
    keep_state_on_disk(deliveries.sparkSession)
    return deliveries.groupBy("run_id").transformWithState(FirstOfKey(), deliveries.schema, "Append", "None")


def first_cluster(times: list[int], enough: int, within: int) -> tuple[int, int] | None:
    """(time, number) of the first time at which ``enough`` of the sorted ``times`` lie less than ``within`` back."""
    start = 0
    for end, time in enumerate(times):
        while times[start] <= time - within:
            start += 1
        if end - start + 1 >= enough:
            while end + 1 < len(times) and times[end + 1] == time:
                end += 1
            return time, end - start + 1
    return None


class ReportClusters(StatefulProcessor):
    """Tells when ``enough`` reports of an app's issue first came within a stretch of microseconds.

    Rows carry ``report`` and ``time``; a report counts with its lowest time. A row
    (app_name, issue, alerted_at in microseconds or null, n_reports) comes out
    whenever the answer changes; null takes back an alert whose reports turn out to be older.
    """

    def __init__(self, enough: int, within: int) -> None:
        self.enough, self.within = enough, within

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.times = handle.getMapState("times", "report string", "time long")
        self.told = handle.getValueState("told", "time long, reports long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        lowest: dict[str, int] = {}
        for row in rows:
            lowest[row.report] = min(row.time, lowest.get(row.report, row.time))
        # One pass over what is known costs less than a look-up for each report.
        times = {report: time for (report,), (time,) in self.times.iterator()}
        lower = {report: time for report, time in lowest.items() if report not in times or time < times[report]}
        if not lower:
            return
        for report, time in lower.items():
            self.times.updateValue((report,), (time,))
        times.update(lower)
        found = first_cluster(sorted(times.values()), self.enough, self.within)
        told = tuple(self.told.get()) if self.told.exists() else None
        if found != told:
            if found:
                self.told.update(found)
            else:
                self.told.clear()
            (app_name, issue), (time, reports) = key, found or (None, 0)
            yield Row(app_name=app_name, issue=issue, alerted_at=time, n_reports=reports)

    def close(self) -> None:
        pass
