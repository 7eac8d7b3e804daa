"""The whole batch run and the BI export bundle.

Stages pass data only through stored tables, so each stage can rerun alone
from the previous stage's output, and every output is replaced on rerun:

ingest (loans, quarantine) -> rankings (two files) -> model (metrics JSON,
importance file, model document, scored loans) -> scorecard (scorecard table
and file, loss-summary file).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import cleansing as C
from lendscope.functions.measures import pct_rate_or_zero, round2_half_even
from lendscope.operators import model as M
from lendscope.operators import ranking as R
from lendscope.operators import scorecard as SC
from lendscope.plans.analytics import export_rankings
from lendscope.plans.ingest import LOANS_TABLE, ingest_loans, loans
from lendscope.plans.modeling import SCORED_TABLE, run_model_step
from lendscope.plans.scoring import MODEL_TABLE, SCORECARD_TABLE, scored_loans, write_scorecard_outputs
from lendscope.plans.status import MESSAGES, refresh_loans
from lendscope.session import output_path
from lendscope.sources.exports import write_csv_export
from lendscope.sources.extract import EXTRACT_TABLE
from lendscope.sources.tables import read_stored, read_table, replace_table, table_state

EXPORTS = [
    "industry_risk_ranking", "state_risk_ranking", "segment_scorecard",
    "expected_loss_summary", "model_feature_importance",
]


class Stages:
    """Which stages of a run are done, so that a run that stopped goes on at the first unfinished one.

    The list is stored with the state of the input. It starts anew when the input has changed or the run was complete.
    """

    def __init__(self, spark: SparkSession, path: str, state: str, last: str):
        self.spark, self.path, self.state, self.done = spark, path, state, []
        try:
            row = read_stored(spark, path).first()
        except FileNotFoundError:
            return
        if row["state"] == state and last not in row["done"]:
            self.done = list(row["done"])

    def run(self, name: str, work: Callable[[], object]) -> None:
        """Do ``work`` unless it was done before the stop."""
        if name not in self.done:
            work()
            self.done.append(name)
            replace_table(self.spark.createDataFrame([(self.state, self.done)], "state string, done array<string>"), self.path)


def risk_run(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Ingest, rank, train and score, then the scorecard from the fitted PDs.

    If an earlier run over the same extract stopped, its finished stages aren't repeated.
    """
    exports = f"{out_dir}/exports"
    stages = Stages(spark, f"{out_dir}/stages", table_state(read_table(spark, data_dir, EXTRACT_TABLE)), "scorecard")

    def stored_loans() -> DataFrame:
        return read_stored(spark, f"{out_dir}/ingest/{LOANS_TABLE}")

    def score_segments() -> None:
        write_scorecard_outputs(read_stored(spark, f"{out_dir}/model/{SCORED_TABLE}"), f"{out_dir}/scorecard", exports)

    stages.run("ingest", lambda: ingest_loans(spark, data_dir, f"{out_dir}/ingest"))
    stages.run("rankings", lambda: export_rankings(stored_loans(), exports))
    stages.run("model", lambda: run_model_step(spark, stored_loans(), f"{out_dir}/model", exports))
    stages.run("scorecard", score_segments)
    return read_stored(spark, f"{out_dir}/scorecard/{SCORECARD_TABLE}")


def risk_run_end_to_end(spark, data_dir):
    """The whole batch run; returns the scorecard built from the freshly fitted model."""
    return risk_run(spark, data_dir, output_path(spark, data_dir, "run"))


def refresh_portfolio(spark: SparkSession, loans_path: str, messages: DataFrame, out_dir: str) -> DataFrame:
    """Bring the stored loans table up to date and redo everything that depends on it, without the raw extract.

    The refreshed loans replace those at ``loans_path``, which must exist. Then come the rankings, the model step and the scorecard from the fitted PDs.
    Returns, per segment, the closed loans and default rate before and after, its expected loss and policy.
    """
    exports, status = f"{out_dir}/exports", F.col("status")
    old = read_stored(spark, loans_path)
    defaulted, resolved = F.count_if(C.is_default(status)), F.count_if(C.is_resolved(status))
    before = old.groupBy(*SC.SEGMENT).agg(
        resolved.alias("resolved_before"),
        round2_half_even(pct_rate_or_zero(defaulted, resolved)).alias("default_rate_before_pct"),
    )
    before = replace_table(before, f"{out_dir}/segments_before")
    loans_table = replace_table(refresh_loans(spark, old, messages, f"{out_dir}/status"), loans_path)
    export_rankings(loans_table, exports)
    run_model_step(spark, loans_table, f"{out_dir}/model", exports)
    scored = read_stored(spark, f"{out_dir}/model/{SCORED_TABLE}")
    card = write_scorecard_outputs(scored, f"{out_dir}/scorecard", exports)
    return card.join(before, SC.SEGMENT).select(
        *SC.SEGMENT,
        "total_loans",
        "resolved_before",
        F.col("resolved_loans").alias("resolved_after"),
        "default_rate_before_pct",
        F.col("observed_default_rate_pct").alias("default_rate_after_pct"),
        "total_expected_loss",
        "recommended_action",
    )


def portfolio_refresh_run(spark, data_dir):
    """Store the loans, then apply the status messages and rebuild rankings, model and scorecard from that table."""
    out = output_path(spark, data_dir, "refresh_run")
    ingest_loans(spark, data_dir, f"{out}/ingest")
    return refresh_portfolio(spark, f"{out}/ingest/{LOANS_TABLE}", read_table(spark, data_dir, MESSAGES), out)


def bi_csv_exports(spark, data_dir):
    """Write the five BI files (published model) and report each file's data rows."""
    out = output_path(spark, data_dir, "bi_exports")
    loans_df = loans(spark, data_dir)
    scored = scored_loans(spark, data_dir)
    write_csv_export(R.industry_risk_ranking(loans_df), f"{out}/industry_risk_ranking",
                     ["risk_rank", "naics_sector"])
    write_csv_export(R.state_risk_ranking(loans_df), f"{out}/state_risk_ranking", ["risk_rank", "state"])
    write_csv_export(SC.segment_scorecard(scored), f"{out}/segment_scorecard", ["naics_sector", "state"])
    write_csv_export(SC.expected_loss_summary(scored), f"{out}/expected_loss_summary", ["naics_sector"])
    write_csv_export(M.feature_importance(read_table(spark, data_dir, MODEL_TABLE)),
                     f"{out}/model_feature_importance", [F.desc("abs_coefficient"), F.asc("feature")])
    parts = [
        spark.read.option("header", True).csv(f"{out}/{name}").select(F.lit(name).alias("export_name"))
        for name in EXPORTS
    ]
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    counts = files.groupBy("export_name").agg(F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame([(name,) for name in EXPORTS], "export_name string")
    return names.join(counts, "export_name", "left").select("export_name", F.coalesce("row_count", F.lit(0)).alias("row_count"))


def model_scorecard_drift(spark, data_dir):
    """How the scorecard moves when the published model is replaced by a freshly fitted one.

    Fits the default model on the loans, scores every loan with both models
    and compares expected loss and policy action per segment.
    """
    from lendscope.functions.scoring import score_loans
    from lendscope.operators.reports import scorecard_drift
    from lendscope.plans.modeling import stored_for_training, train
    from lendscope.plans.scoring import published_model

    loans_df = stored_for_training(spark, data_dir)
    result = train(loans_df)
    fitted = SC.segment_scorecard(score_loans(loans_df, result.model.params()))
    published = SC.segment_scorecard(score_loans(loans_df, published_model(spark, data_dir)))
    return scorecard_drift(published, fitted)
