"""Jobs that train models on several tables and write their predictions back."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.operators.ml.models import UntrainableError
from tablero.plans.modelling import ModelRequest, train_model, write_predictions
from tablero.session import dataset_dir, new_run_dir
from tablero.sources.storage import TableStore
from tablero.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

STOCK = "inventario"
STATUS_MODEL = ModelRequest("estado", ("stock_actual", "stock_minimo", "sucursal", "producto", "fecha"), "ridge", "actualizado_en")

#: Table and request; without named features, all columns but the target and the first one count.
REQUESTS = [
    (STOCK, ModelRequest("estado", None, "rf", "actualizado_en")),
    (STOCK, ModelRequest("stock_actual", None, "logreg", "actualizado_en")),
    ("ventas_diarias", ModelRequest("total", ("cantidad", "precio_unitario"), "ridge", "registrado_en")),
    ("ventas_diarias", ModelRequest("devuelto", ("canal", "categoria", "descuento"), "logreg")),
    ("indicadores_diarios", ModelRequest("caja_objetivo", None, "rf", "fecha")),
    ("turnos", ModelRequest("sueldo", None, "rf")),
]


def stock_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Learn the stock status from labelled snapshots and predict it for all of them.

    The latest fifth of the labelled snapshots tests the model. The stock table is written back
    with ``pred_estado``.
    """
    stock = read_table(spark, folder, STOCK).withColumn("estado", F.upper(F.btrim("estado")))
    key = stock.columns[0]
    bundle, split = train_model(stock, STATUS_MODEL, key, f"{dataset_dir(spark, folder, 'models')}/stock-status", rounds=30, rate=0.3)
    unlabelled = stock.where(F.col("estado").isNull() | F.col(STATUS_MODEL.time_column).isNull())
    store = TableStore(spark, new_run_dir(spark, "stock-status"))
    store.register(STOCK, table_path(folder, STOCK))
    rows = split.unionByName(unlabelled.withColumn("split", F.lit("unlabelled")))
    return write_predictions(bundle, rows, store, STOCK).select(key, "split", "pred_estado")


def worked_off_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Train, test, save and apply one model per request, several at a time; report each.

    A request that can't be trained is refused with its reason in the log, and the others go on.
    """
    root, models = new_run_dir(spark, "model-requests"), dataset_dir(spark, folder, "models")

    def work(numbered: tuple[int, tuple[str, ModelRequest]]) -> tuple:
        number, (name, request) = numbered
        table = read_table(spark, folder, name)
        try:
            bundle, _ = train_model(table, request, table.columns[0], f"{models}/request-{number}", trees=50, rounds=30, rate=0.3)
            scored = write_predictions(bundle, table, TableStore(spark, f"{root}/{number}"), name).count()
        except (UntrainableError, PySparkException) as reason:
            log.warning("request %d refused: %s", number, reason)
            return (number, "refused", *[None] * 6)
        m = bundle.metrics
        return (number, "trained", bundle.task, bundle.algo, m["n_train"], m["n_test"], scored, m["r2" if bundle.task == "regression" else "accuracy"])

    with ThreadPoolExecutor(3) as pool:
        rows = list(pool.map(work, enumerate(REQUESTS, 1)))
    return spark.createDataFrame(rows, "request int, status string, task string, algorithm string, n_train bigint, n_test bigint, n_scored bigint, score double")
