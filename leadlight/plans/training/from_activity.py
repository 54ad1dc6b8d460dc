"""Model training on raw site activity, using only events before each prospect's first contact."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from leadlight.functions.draws import draw
from leadlight.models.features import FeatureSpec
from leadlight.models.scoring import save_model, score
from leadlight.models.training import fit_model
from leadlight.operators import visits
from leadlight.operators.metrics import evaluate
from leadlight.plans.training.train import to_metrics_record
from leadlight.policy import HOLDOUT_FRACTION
from leadlight.schema import LABEL
from leadlight.sources.storage import new_temp_path, write_record
from leadlight.sources.tables import read_table, write_table


def build_labelled_visits(activity: DataFrame, contacts: DataFrame) -> DataFrame:
    """Build point-in-time features for each visit that ended before the prospect's first contact.

    The label indicates whether the prospect ever made contact. The window runs over one row per
    visit, so it processes at most 48 rows per prospect per day.
    """
    first_contacts = contacts.groupBy("prospect_id").agg(
        F.min("contacted_at").alias("first_contact")
    )
    window = Window.partitionBy("prospect_id").orderBy("visit_end")
    agg_specs = visits.get_total_aggregations()
    running_totals = {
        name: agg_fn(expr).over(window) for name, (agg_fn, expr) in agg_specs.items()
    }
    first_contact = col("first_contact")
    visits_with_totals = (
        visits.summarise_visits(*visits.sessionize_activity(activity), "latest_action")
        .join(first_contacts, "prospect_id", "left")
        .filter(first_contact.isNull() | (col("visit_end") < first_contact))
        .withColumn("total_visits", lit(1))
        .withColumns(running_totals)
    )
    label = first_contact.isNotNull().cast("bigint").alias(LABEL)
    features = visits.with_behaviour_features(visits_with_totals)
    return features.select(
        "prospect_id", "visit_end", *visits.BEHAVIOUR_FEATURES, label
    )


def train_from_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    top_labels: int | None = None,
) -> DataFrame:
    """Train and evaluate a forest on the visits that prospects made before contacting an agent.

    Writes the `training` table, the model and its metrics. The split is by prospect: 20% are held
    out with all their visits, and only holdout rows have a `probability`.
    """
    out_dir = out_dir or new_temp_path(spark, "activity_training")
    tables = (
        read_table(spark, data_dir, name)
        for name in ("site_activity", "agent_contacts")
    )
    split = when(
        draw("holdout", "prospect_id") < HOLDOUT_FRACTION, "holdout"
    ).otherwise("fit")
    labelled = write_table(
        build_labelled_visits(*tables).withColumn("side", split), f"{out_dir}/training"
    )
    train, holdout = (
        labelled.filter(col("side") == name) for name in ("fit", "holdout")
    )

    train_with_ids = train.withColumn("record_id", xxhash64("prospect_id", "visit_end"))
    model = fit_model(
        train_with_ids, spec=FeatureSpec(("last_action",), top_labels=top_labels)
    )
    save_model(spark, model, f"{out_dir}/model")
    scored = score(model, holdout)
    write_record(
        spark,
        f"{out_dir}/metrics.json",
        to_metrics_record(evaluate(scored, "probability")),
    )
    return scored.unionByName(train, allowMissingColumns=True)
