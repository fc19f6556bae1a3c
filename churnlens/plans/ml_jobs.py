"""Model jobs: split, encoders, learners, selection, scoring and attributions over a folder of tables.

Fitted models are kept per training data and parameters (see ``churnlens.ml.store``),
so scoring and attribution reuse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from churnlens.ml import encoders as EC
from churnlens.ml import metrics as MT
from churnlens.ml import models as MD
from churnlens.ml import store as ST
from churnlens.ml import training as TR
from churnlens.ml.attribution import churn_drivers, explain_subscribers, top_reasons
from churnlens.ml.split import stratified_split
from churnlens.operators.campaigns import retention_base, retention_eligible
from churnlens.operators.enrich import engineer_features, service_names
from churnlens.operators.sampling import seeded_sample
from churnlens.operators.targeting import score_drift
from churnlens.plans.inputs import lookup, scored, scores, subscribers
from churnlens.session import tables_dir, written_once
from churnlens.sources.sinks import current_table, publish_table


PREDICTION_COLUMNS = ("customer_id", "predicted_churn_type", "p_bundle_switch", "p_company_churn", "p_stayed")


def _frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return engineer_features(subscribers(spark, base_dir), lookup(spark, base_dir, "ott_services"))


def _train_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return stratified_split(_frame(spark, base_dir)).filter(F.col("split") == "train")


def _training_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return subscribers(spark, base_dir), lookup(spark, base_dir, "plan_rates"), lookup(spark, base_dir, "ott_services")


def run_stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return stratified_split(subscribers(spark, base_dir).select("customer_id", "churn_type"))


def run_target_encoding_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return EC.target_encoding_map(_train_rows(spark, base_dir))


def run_ordinal_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return EC.ordinal_index(subscribers(spark, base_dir).select("customer_id", "plan_tier"),
                            lookup(spark, base_dir, "plan_rates"))


def run_one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicators of every subscriber for the levels fitted on training rows, in long form."""
    subs = written_once(subscribers(spark, base_dir).select("customer_id", "churn_type", *EC.ONE_HOT_COLUMNS))
    return EC.one_hot_entries(subs, stratified_split(subs).filter(F.col("split") == "train"))


def run_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled plain numeric features of every subscriber, by training mean and population sd."""
    frame = written_once(_frame(spark, base_dir))
    train = stratified_split(frame).filter(F.col("split") == "train")
    scaler = EC.fit_scaler(train, EC.numeric_feature_columns(train))
    entries = [F.struct(F.lit(c).alias("feature"),
                        ((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias("scaled")) for c, (m, s) in scaler.items()]
    return frame.select("customer_id", F.explode(F.array(*entries)).alias("e")).select(
        "customer_id", "e.feature", "e.scaled")


def run_feature_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    train = _train_rows(spark, base_dir)
    encoder = EC.FeatureEncoder(None, EC.one_hot_levels(train),
                                {c: (0.0, 1.0) for c in EC.numeric_feature_columns(train)},
                                service_names(lookup(spark, base_dir, "ott_services")))
    rows = [(i, name, block) for i, (name, block) in enumerate(encoder.layout())]
    return spark.createDataFrame(rows, "position int, feature string, block string")


def run_encode_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return MD.encode_labels(_train_rows(spark, base_dir))


def run_balanced_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return MD.balanced_weights(_train_rows(spark, base_dir).select("customer_id", "churn_type"))


def run_train_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out predictions of the class-balanced forest."""
    run = ST.fitted(spark, *_training_tables(spark, base_dir), {"forest": None})["forest"]
    return run.table("test_predictions").select(*PREDICTION_COLUMNS)


def run_train_boosted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out predictions of the boosted model."""
    run = ST.fitted(spark, *_training_tables(spark, base_dir), {"boosted": None})["boosted"]
    return run.table("test_predictions").select(*PREDICTION_COLUMNS)


def run_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return MT.classification_report(scored(spark, base_dir))


def run_macro_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    return MT.macro_f1(scored(spark, base_dir))


def run_select_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out macro F1 of the forest and the boosted model, and which one wins."""
    return run_train_churn_models(spark, base_dir)


def run_train_churn_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train both learners, save them with their encoders and make the better one current; returns (model, macro_f1, is_winner)."""
    runs = ST.fitted(spark, *_training_tables(spark, base_dir), {"forest": None, "boosted": None})
    ST.choose(runs)
    return ST.compare(runs)


def _fresh_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = _training_tables(spark, base_dir)
    return TR.score_customers(*tables, ST.current_or_trained(spark, *tables).model_path)


def run_score_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every subscriber with the current model and publish the predictions as the current table."""
    return publish_table(_fresh_scores(spark, base_dir), tables_dir(spark), "predictions")


def run_score_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the delivered scores with a fresh scoring of the same subscribers by the current model."""
    return score_drift(scores(spark, base_dir), _fresh_scores(spark, base_dir))


def run_retention_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every subscriber worth a retention offer by fresh scores: what raises their risk of leaving most."""
    subs, plans, services = _training_tables(spark, base_dir)
    model = ST.current_or_trained(spark, subs, plans, services).model_path
    eligible = written_once(retention_eligible(retention_base(TR.score_customers(subs, plans, services, model)))
                            .select("customer_id", "churn_prob"), "eligible")
    reasons = top_reasons(subs.join(eligible, "customer_id", "left_semi"), plans, services, model)
    return reasons.join(eligible, "customer_id").select("customer_id", "rank", "feature", "value", "churn_prob")


def _attributions(spark: SparkSession, base_dir: str, n: int, seed: int, again: bool) -> DataFrame:
    """The attribution table of this data and the current model; computed when asked to, or when there is none yet."""
    subs, plans, services = _training_tables(spark, base_dir)
    model = ST.current_or_trained(spark, subs, plans, services).model_path
    name = f"attributions-{TR.model_key(TR.data_digest(subs, plans, services), {'model': model, 'n': n, 'seed': seed})}"
    if not again:
        try:
            return current_table(spark, tables_dir(spark), name)
        except AnalysisException:
            pass
    return publish_table(explain_subscribers(seeded_sample(subs, n, seed), plans, services, model), tables_dir(spark), name)


def run_explain_predictions(spark: SparkSession, base_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Tree attributions of the current model for a seeded sample of subscribers, written as a long table."""
    return _attributions(spark, base_dir, n, seed, again=True)


def run_churn_drivers(spark: SparkSession, base_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Rank the model's features by their saved attributions to each class."""
    return churn_drivers(_attributions(spark, base_dir, n, seed, again=False))
