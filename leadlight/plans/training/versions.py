"""Register model versions with their settings and compare them on a shared test set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from leadlight.functions.scores import is_high_priority, is_labelled
from leadlight.models.features import FeatureSpec
from leadlight.models.registry import ModelRegistry
from leadlight.models.scoring import score_with_models
from leadlight.models.training import forest, run_parallel_fits
from leadlight.operators.leads import filter_created_between, training_window
from leadlight.operators.metrics import evaluate
from leadlight.operators.rows import from_records, unpivot_features
from leadlight.plans.training.experiments import labelled_messages
from leadlight.plans.training.train import fit_and_evaluate
from leadlight.schema import LABEL
from leadlight.sources.storage import checkpointed, new_temp_path
from leadlight.sources.tables import read_table, write_table

# Version -> (number of trees, max depth, training dataset).
_CANDIDATE_CONFIGS = {
    "1": (20, 5, "all"),
    "2": (100, 10, "all"),
    "3": (20, 5, "last_30_days"),
}
_COMPARISON_SCHEMA = (
    "version string, n_trees int, max_depth int, training_data string, n_labelled bigint, "
    "holdout_auc double, n_test bigint, test_auc double, n_rerouted bigint, best boolean"
)


def compare_model_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    top_labels: int | None = None,
) -> DataFrame:
    """Register three forests with their settings and metrics, and compare them on the lead feed.

    `out_dir` is the model registry; the `comparison` table is also written there. Versions that are
    already registered are not retrained, and the production model is unchanged.
    """
    registry = ModelRegistry(spark, out_dir or new_temp_path(spark, "registry"))
    leads = read_table(spark, data_dir, "leads")
    spec = FeatureSpec(top_labels=top_labels)
    labelled = leads.filter(is_labelled())
    datasets = {
        "all": labelled,
        "last_30_days": filter_created_between(labelled, *training_window(leads)),
    }
    row_counts = {name: df.count() for name, df in datasets.items()}

    def train_and_register(version: str) -> None:
        n_trees, max_depth, dataset = _CANDIDATE_CONFIGS[version]
        model, metrics = fit_and_evaluate(
            datasets[dataset], forest(n_trees, max_depth), spec
        )
        registry.add(
            version,
            model,
            metrics,
            {"training_data": dataset, "n_labelled": row_counts[dataset]},
        )

    missing_versions = [
        version for version in _CANDIDATE_CONFIGS if not registry.has(version)
    ]
    run_parallel_fits(spark, row_counts["all"], train_and_register, missing_versions)
    messages = labelled_messages(read_table(spark, data_dir, "lead_feed"))
    comparison = compare_versions(registry, messages, list(_CANDIDATE_CONFIGS))
    result = comparison.withColumn("version", col("version").cast("int"))
    return write_table(result, f"{registry.path}/comparison")


def compare_versions(
    registry: ModelRegistry, labelled: DataFrame, versions: list[str] | None = None
) -> DataFrame:
    """Return registry metadata and test metrics on `labelled` for each version (default: all).

    `n_rerouted` counts the leads whose priority differs from the one the first version assigns.
    `best` flags the version with the highest AUC on these leads; ties go to the earlier version.
    """
    if not (versions := versions or registry.versions()):
        raise LookupError(f"there is no model version in {registry.path}")
    score_cols = [f"score_{index}" for index in range(len(versions))]
    models = dict(zip(score_cols, registry.load_all(versions).values()))
    scores = checkpointed(
        score_with_models(models, labelled).select(LABEL, *score_cols)
    )
    priority_flags = [is_high_priority(col(name)) for name in score_cols]
    rerouted_exprs = (count_if(flag != priority_flags[0]) for flag in priority_flags)
    n_test, *rerouted_counts = scores.agg(count("*"), *rerouted_exprs).first()
    metrics = evaluate(
        unpivot_features(scores, score_cols, keep=[LABEL]), "value", by=["feature"]
    )
    aucs = dict(metrics.select("feature", "auc").collect())
    best_col = max(
        score_cols, key=lambda name: -1 if aucs.get(name) is None else aucs[name]
    )
    records = [
        registry.settings(version)
        | {"version": version, "holdout_auc": registry.metrics(version).get("auc")}
        | {
            "n_test": n_test,
            "test_auc": aucs.get(name),
            "n_rerouted": n_rerouted,
            "best": name == best_col,
        }
        for version, name, n_rerouted in zip(versions, score_cols, rerouted_counts)
    ]
    return from_records(registry.spark, records, _COMPARISON_SCHEMA)
