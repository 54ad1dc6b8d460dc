"""Business rules and model defaults, centralised to keep all jobs consistent."""

SEED = 42

# Fraction of prospects reserved for streaming, and fraction of the rest held out for evaluation.
STREAM_FRACTION = 0.3
HOLDOUT_FRACTION = 0.2
N_STAGED_FILES = 100

# Edges between the nine visit bins; a value on an edge falls into the upper bin.
VISIT_BIN_EDGES = (10, 20, 50, 75, 100, 150, 200, 300)

# Hyperparameters of the production random forest.
N_TREES = 20
MAX_DEPTH = 5

# A probability must strictly exceed these to predict a contact or flag a lead as high-priority.
CONTACT_THRESHOLD = 0.5
HIGH_PRIORITY_THRESHOLD = 0.7
# Target for tuning the high-priority threshold: the percentage of leads above it that make contact.
TARGET_PRECISION_PCT = 88

# Deploy a candidate above DEPLOY_AUC_THRESHOLD; retrain a model below RETRAIN_AUC_THRESHOLD.
DEPLOY_AUC_THRESHOLD = 0.85
RETRAIN_AUC_THRESHOLD = 0.8
TRAINING_WINDOW_DAYS = 30

# Percentage of live traffic routed to a new model at each step of a canary rollout.
CANARY_STEPS = (10, 25, 50, 100)

# A feature has drifted when its KL divergence over these bins exceeds DRIFT_KL_THRESHOLD.
DRIFT_KL_THRESHOLD = 0.1
DRIFT_BIN_EDGES = {
    "total_visits": VISIT_BIN_EDGES,
    "browse_time": VISIT_BIN_EDGES,
    "listings_per_session": (1, 2, 3, 5, 8),
}

# Browsing values above this percentile of the training data are outliers.
OUTLIER_PERCENTILE = 99

# Data cleaning: fill values for null categories, and sparse or redundant columns to drop.
NULL_FILL_VALUES = {"status_tag": "No Status", "referral_source": "Unknown"}
CLEANUP_DROP_COLUMNS = ("city", "country", "last_action")
