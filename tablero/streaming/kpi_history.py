"""The KPI monitor month by month: what its rule check did at the end of each month of loaded rows.

Files arrive with whole months of rows, one or several at a time. The stream keeps what every
month adds to every KPI, which is a row per month however many rows there are. From these rows
each micro-batch finds the KPIs' values at the end of every month and checks all rules against
them at once, so catching up on years of data takes one pass.

The log is written whole by every micro-batch. Alerts and notifications have ids that derive
from the rule, so a replayed batch or a restart leaves each of them once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.operators import alerts
from tablero.sources.storage import TableStore
from tablero.streaming.kpi_monitor import ALERTS_TABLE, OUTBOX_TABLE, kpi_inputs, table_source, table_stream

LOG_TABLE = "rule_check_log"


def rule_check_log(months: DataFrame, kpis: list[dict], rules: DataFrame) -> DataFrame:
    """Every active rule that fires at the end of a month, over all rows up to then.

    ``months`` has a row per month: ``batch_month`` and, for each of ``kpis``, what the month adds
    to it (``p<kpi_id>``, see ``alerts.kpi_part``). Returns ``batch_month, rule_id, action,
    current_value``. ``action`` is ``opened`` the first time that a rule fires and ``refreshed``
    after that, since nothing resolves an alert.
    """
    # One task orders all months, which are few however large the tables get.
    up_to_now = Window.orderBy("batch_month").rowsBetween(Window.unboundedPreceding, 0)
    running = months.select("batch_month", *[
        alerts.kpi_running_value(k, f"p{k['kpi_id']}", up_to_now).alias(f"k{k['kpi_id']}") for k in kpis])
    fired = alerts.alert_rule_eval(rules, running.select("batch_month", alerts.kpi_rows(kpis)), by=["batch_month"])
    nth = F.row_number().over(Window.partitionBy("rule_id").orderBy("batch_month"))
    return fired.select("batch_month", F.col("rule_id").cast("long").alias("rule_id"),
                        F.when(nth == 1, "opened").otherwise("refreshed").alias("action"),
                        F.round("current_value", 2).cast(alerts.ALERT_VALUE_TYPE).alias("current_value"))


def _alerts_of(log: DataFrame, rules: DataFrame) -> DataFrame:
    """One alert per rule in the log, triggered at the end of the first month, with the latest value."""
    per_rule = log.groupBy("rule_id").agg(F.min("batch_month").alias("first"), F.max_by("current_value", "batch_month").alias("current_value"))
    return per_rule.join(rules.select("rule_id", "threshold_value"), "rule_id").select(
        alerts.new_alert_id(F.col("rule_id"), "monthly").alias("alert_id"), "rule_id",
        F.add_months("first", 1).cast("timestamp_ntz").alias("triggered_at"), F.lit("new").alias("status"), "current_value",
        F.col("threshold_value").cast(alerts.ALERT_VALUE_TYPE).alias("threshold_value"))


def _write_alerts(log: DataFrame, kpis: DataFrame, rules: DataFrame, store: TableStore) -> None:
    """Open and refresh alerts by the log, and queue the notifications of new ones first."""
    found = _alerts_of(log, rules)
    if store.exists(ALERTS_TABLE):
        known = store.read(ALERTS_TABLE).select("alert_id", F.col("status").alias("had_status"), F.col("current_value").alias("had_value"))
        found = found.join(known, "alert_id", "left").where("had_status is null or had_value <> current_value").withColumn(
            "status", F.coalesce("had_status", "status")).drop("had_status", "had_value")
    store.append_new(alerts.notification_outbox(found, rules, kpis), OUTBOX_TABLE, ["alert_id", "notification_type", "recipient"])
    store.update(found, ALERTS_TABLE, ["alert_id"])


def run_history(spark: SparkSession, folder: str, loaded_at: Mapping[str, str], kpis: DataFrame,
                rules: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Bring the log, alerts and notifications in ``store`` up to date with all files in ``folder``, then stop.

    ``loaded_at`` names the tables and their columns with the time of loading. Run it again with
    the same ``store`` and ``checkpoint`` for files that came since; each new file holds whole
    months. Rows without a time of loading are left out.
    """
    schemas = {t: spark.read.parquet(table_source(spark, folder, t)[0]).schema for t in loaded_at}
    _, by_table = alerts.plan_kpis(kpis, schemas)
    sources = {t: table_stream(spark, folder, t, schemas[t]) for t in loaded_at}
    month = {t: F.trunc(F.col(at).cast("date"), "month").alias("batch_month") for t, at in loaded_at.items()}
    rows, inputs = kpi_inputs(sources, by_table, month)
    months = rows.where("batch_month is not null").groupBy("batch_month").agg(
        *[alerts.kpi_part(k, dtype, F.col(f"x{k['kpi_id']}")).alias(f"p{k['kpi_id']}") for k, dtype in inputs])

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.replace(rule_check_log(batch, [k for k, _ in inputs], rules), LOG_TABLE)
        _write_alerts(store.read(LOG_TABLE), kpis, rules, store)

    months.writeStream.outputMode("complete").foreachBatch(handle).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
