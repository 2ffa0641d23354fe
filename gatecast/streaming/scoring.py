"""Score flights as their features arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gatecast.ml.persistence import load_model
from gatecast.plans.scoring import append_scores
from gatecast.sources.store import Store
from gatecast.streaming.sink import start_transactional_sink


def score_flights(
    store: Store, model_dir: str, features: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each flight to the predictions table, or to the unscored table if a feature is missing."""
    score_batch = partial(append_scores, model=load_model(store.spark, model_dir))
    return start_transactional_sink(
        store, "score_flights", features, score_batch, every
    )
