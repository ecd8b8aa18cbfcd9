"""Streaming jobs with out-of-order data, a first batch with no valid rows, and a mid-batch failure."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from downdraft.conventions import BAR_KEY, CLASSIFICATION
from downdraft.models.registry import load_saved_models
from downdraft.queries import streams
from downdraft.sources.stored_table import StoredTable
from downdraft.streaming.base import StreamJob, read_landing_stream
from downdraft.streaming.classifier_monitor import ClassifierMonitor
from downdraft.streaming.clean_bars import CleanBars
from downdraft.streaming.drop_alerts import DropAlerts
from downdraft.streaming.drop_labels import DropLabels
from downdraft.streaming.latest_indicators import LatestIndicators
from tests import brute_force
from tests.builders import make_models_df, make_saved_model
from tests.comparing import assert_same_rows, run_sql_on, to_pandas

# Batches: 0 = only incomplete bars, 1 = most early bars, 2 = late-arriving early bars, 3 = the rest, mostly in order.
DELIVERY_NUMBER_EXPR = "CASE WHEN symbol IS NULL THEN 0 WHEN bar_id > 3000 THEN 3 WHEN bar_id % 7 = 0 THEN 2 ELSE 1 END"
INTERRUPTED_DELIVERY = 2


def feed(
    job: StreamJob, df, landing_dir, fail_after_merging_into: StoredTable | None = None
):
    """Write ``df`` to the landing directory in four batches, running the job and yielding its result after each."""
    for batch_index in range(4):
        df.where(f"{DELIVERY_NUMBER_EXPR} = {batch_index}").coalesce(2).write.parquet(
            f"{landing_dir}/{batch_index}"
        )
        stream_df = read_landing_stream(job.spark, str(landing_dir), df.schema)
        if batch_index == INTERRUPTED_DELIVERY and fail_after_merging_into:
            run_with_injected_failure(job, stream_df, fail_after_merging_into)
        job.run(stream_df)
        yield job.result()


def run_with_injected_failure(job: StreamJob, stream_df, table: StoredTable) -> None:
    original_merge = table.merge

    def merge_then_fail(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(table, "merge", merge_then_fail)
        job.run(stream_df)


def test_every_bar_is_routed_exactly_once(spark, raw_bars, tmp_path):
    *_, routed_df = feed(CleanBars(spark, f"{tmp_path}/job"), raw_bars, tmp_path / "in")
    assert_same_rows(
        routed_df, run_sql_on(streams.ROUTED_BARS_SQL, price_bars=raw_bars)
    )


def test_latest_indicators_are_idempotent_on_batch_replay(spark, raw_bars, tmp_path):
    job = LatestIndicators(spark, f"{tmp_path}/job")
    *_, indicators_df = feed(job, raw_bars, tmp_path / "in", job.board)
    assert_same_rows(
        indicators_df, run_sql_on(streams.LATEST_INDICATORS_SQL, price_bars=raw_bars)
    )


def test_late_bars_update_affected_labels(spark, raw_bars, tmp_path):
    job = DropLabels(spark, f"{tmp_path}/job")
    *_, labels_df = feed(job, raw_bars, tmp_path / "in", job.closes)
    assert_same_rows(
        labels_df, run_sql_on(streams.KNOWN_LABELS_SQL, price_bars=raw_bars)
    )


def test_late_bars_update_and_retract_alerts(spark, raw_bars, panel, tmp_path):
    model = make_saved_model(
        2, CLASSIFICATION, 3, "network", ["volume", "macd", "obv"], [5, 4]
    )
    job = DropAlerts(
        spark,
        f"{tmp_path}/job",
        load_saved_models(make_models_df(spark, [model]), CLASSIFICATION),
    )
    _, early_alerts, _, final_alerts = map(
        to_pandas, feed(job, raw_bars, tmp_path / "in", job.alerts)
    )

    scorable_pdf = brute_force.outcome_table(panel, 1)
    probability = 1 / (1 + np.exp(-brute_force.forward_pass(model, scorable_pdf)))
    scored_pdf = scorable_pdf.assign(model_id=2, horizon=3, probability=probability)
    assert_same_rows(
        final_alerts,
        scored_pdf.query("probability > 0.6")[
            ["model_id", "horizon", *BAR_KEY, "probability"]
        ],
    )
    assert set(early_alerts.bar_id) - set(final_alerts.bar_id)


def test_late_scores_are_aggregated_by_event_time_month(spark, raw_bars, tmp_path):
    scores_df = raw_bars.where("ts IS NOT NULL").selectExpr(
        *BAR_KEY,
        "1 AS horizon",
        "explode(array('network', 'forest')) AS model",
        "bar_id % 11 / 10 AS probability",
        "close",
        "open * 0.95 AS later_close",
    )
    job = ClassifierMonitor(spark, f"{tmp_path}/job")
    *_, monthly_df = feed(job, scores_df, tmp_path / "in", job.months)
    assert_same_rows(
        monthly_df,
        run_sql_on(streams.MONTHLY_CLASSIFIER_METRICS_SQL, classifier_scores=scores_df),
    )
