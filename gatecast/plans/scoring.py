"""Score flights with a saved model and maintain the latest score per flight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.ml.base import Model
from gatecast.ml.persistence import load_model
from gatecast.ml.preparation import is_complete
from gatecast.operators.predictions import latest_scores, merge_scores
from gatecast.schemas import ID, MODEL_INPUTS, PREDICTIONS, Table
from gatecast.session import checkpoint_rows
from gatecast.sources.store import Store, Transaction

UNSCORED = Table("unscored_flights", {ID: "bigint", "null_columns": "string"})
CURRENT_SCORES = Table(
    "current_scores",
    {**PREDICTIONS.columns, "n_scores": "bigint", "id_range": "int"},
    partition_by=("id_range",),
)

# IDs are ordered by departure, so new scores touch few partitions. The modulo caps the partition count.
_IDS_PER_RANGE_BITS = 26
_ID_RANGES = 1024


def write_predictions(store: Store, model_path: str, features: DataFrame) -> DataFrame:
    """Append a saved model's scores to the prediction log and return the appended rows."""
    model = load_model(store.spark, model_path)
    with store.transaction() as txn:
        append_scores(txn, features, model)
    return txn.last_written(PREDICTIONS)


def append_scores(txn: Transaction, features: DataFrame, model: Model) -> None:
    """Append scores with their write timestamp, and record flights with null features as unscored."""
    null_columns = F.concat_ws(
        ",", *[F.when(F.col(name).isNull(), name) for name in MODEL_INPUTS]
    )
    unscored_df = features.where(~is_complete()).withColumn(
        "null_columns", null_columns
    )
    scores_df = model.score(features.select(ID, *MODEL_INPUTS))
    txn.append_each((PREDICTIONS, scores_df), (UNSCORED, unscored_df))


def merge_current_scores(store: Store, log_df: DataFrame, batch_id: str) -> None:
    """Upsert a batch of the prediction log into ``current_scores``. Idempotent per ``batch_id``."""

    def add_id_range(df: DataFrame) -> DataFrame:
        id_range = F.pmod(F.shiftright(ID, _IDS_PER_RANGE_BITS), _ID_RANGES)
        return df.withColumn("id_range", id_range.cast("int"))

    with store.transaction() as txn:
        if txn.claim(f"scores {batch_id}"):
            latest_df = checkpoint_rows(add_id_range(latest_scores(log_df)))
            txn.merge(
                CURRENT_SCORES, latest_df, lambda df: add_id_range(merge_scores(df))
            )


def read_current_scores(store: Store) -> DataFrame:
    return store.read(CURRENT_SCORES).drop("id_range")
