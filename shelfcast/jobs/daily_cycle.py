"""End-to-end daily pipeline, from nightly sales batches to the dashboard refresh."""

import datetime as dt
import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import forecast
from shelfcast.jobs.dashboard import Dashboard
from shelfcast.jobs.documents import import_realtime_alerts
from shelfcast.jobs.forecast import ForecastSettings
from shelfcast.jobs.history import merge_updates, initialize_store
from shelfcast.models.forest import SalesForest
from shelfcast.sources.documents import read_alerts_at, read_forecasts_at
from shelfcast.storage import files
from shelfcast.storage.day_table import PartitionSpec
from shelfcast.storage.history_store import HistoryStore
from shelfcast.storage.tables import Table

log = logging.getLogger(__name__)


class DailyCycle:
    """Orchestrates the merge, train, publish and dashboard stages under one root directory.

    Stages exchange data only through published tables, and each writes a completion marker.
    Rerunning with the same run id therefore resumes from the failed stage.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: ForecastSettings = ForecastSettings(),
        grain: PartitionSpec = PartitionSpec(),
    ):
        self.spark = spark
        self.root = root
        self.settings = settings
        self.grain = grain
        self.history_path = f"{root}/history"
        self.quarantine_path = f"{root}/quarantine"
        self.model_path = f"{root}/model"
        self.baselines_path = f"{root}/baselines"
        self.forecasts_path = f"{root}/forecasts"
        self.alerts_path = f"{root}/alerts"
        self.dashboard = Dashboard(spark, f"{root}/dashboard", self.alerts_path)

    def run(
        self,
        run_id: str,
        updates: DataFrame,
        initial_history: DataFrame | None = None,
        alert_documents: DataFrame | None = None,
    ) -> dict[str, dict]:
        """Run the incomplete stages of ``run_id`` and return the reports for all stages.

        ``initial_history`` initializes the history store if it doesn't exist. Real-time alerts in
        ``alert_documents`` are added to the feed; its batch alerts are superseded by this run's.
        """
        stages = {
            "merge": lambda: self._merge(updates, initial_history),
            "train": self._train,
            "publish": lambda: self._publish(alert_documents),
            "dashboard": self._refresh_dashboard,
        }
        return {name: self._once(run_id, name, stage) for name, stage in stages.items()}

    def _once(self, run_id: str, name: str, stage: Callable[[], dict]) -> dict:
        marker_path = f"{self.root}/_runs/{run_id}/{name}.json"
        if files.exists(self.spark, marker_path):
            log.info("run %s: stage %s is already done", run_id, name)
            return json.loads(files.read_text(self.spark, marker_path))
        report = stage()
        files.create_text(self.spark, marker_path, json.dumps(report))
        log.info("run %s: stage %s finished with %s", run_id, name, report)
        return report

    def _history(self, since: dt.date | None = None) -> DataFrame:
        return HistoryStore(self.spark, self.history_path).read_sales(since=since)

    def _merge(self, updates: DataFrame, initial_history: DataFrame | None) -> dict:
        report = {}
        if initial_history is not None:
            report = initialize_store(initial_history, self.history_path, self.grain)
        return report | merge_updates(updates, self.history_path, self.quarantine_path)

    def _train(self) -> dict:
        forest, baselines = forecast.train(
            self._history(self.settings.since), self.settings
        )
        forest.save(self.model_path)
        series_count = Table(self.spark, self.baselines_path).replace(baselines)
        return {"families": forest.numbering.size, "series": series_count}

    def _publish(self, alert_documents: DataFrame | None) -> dict:
        report = forecast.publish(
            SalesForest.load(self.spark, self.model_path),
            Table(self.spark, self.baselines_path).read(),
            self.forecasts_path,
            self.alerts_path,
            self.settings,
        )
        if alert_documents is not None:
            report |= import_realtime_alerts(alert_documents, self.alerts_path)
        return report

    def _refresh_dashboard(self) -> dict:
        return self.dashboard.refresh(
            self._history(),
            read_forecasts_at(self.spark, self.forecasts_path),
            read_alerts_at(self.spark, self.alerts_path),
        )
