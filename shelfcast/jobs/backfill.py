"""Backfill real-time alerts from archived events after an outage of the streaming monitor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.rules import SurgeRule
from shelfcast.operators.surges import find_surge_candidates
from shelfcast.scratch import observe_metrics
from shelfcast.storage.alert_store import AlertStore


def backfill_surge_alerts(
    events: DataFrame, alerts_path: str, rule: SurgeRule = SurgeRule()
) -> dict[str, int]:
    """Upsert the final alerts the monitor would produce for ``events``; leave others unchanged."""
    table = AlertStore(events.sparkSession, alerts_path).realtime
    is_surge = rule.is_surge("total_sales")
    candidates, observation = observe_metrics(
        find_surge_candidates(events, rule), alerts=F.count_if(is_surge)
    )
    table.upsert(candidates, withdraw=~is_surge)
    return {"alerts": observation.get["alerts"]}
