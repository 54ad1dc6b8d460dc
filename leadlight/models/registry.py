"""Model registry that keeps versions on shared storage and tracks the production release."""

from collections.abc import Collection, Mapping
from typing import Any, NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from leadlight.models.features import FeatureSpec, get_feature_columns, get_vector_size
from leadlight.models.scoring import load_model, save_model
from leadlight.models.training import fit_model
from leadlight.parallel import in_parallel
from leadlight.sources.storage import (
    exists,
    list_names,
    publish_record,
    read_record,
    write_record,
)

# Maps Spark ML param names to the setting names recorded with each version.
_PARAM_NAMES = {"numTrees": "n_trees", "maxDepth": "max_depth", "seed": "seed"}


class Release(NamedTuple):
    """Serving config: route `canary_pct` % of prospects to `canary` and the rest to `version`."""

    version: str | None = None
    replaces: str | None = None
    canary: str | None = None
    canary_pct: int = 0
    cause: str | None = None


class ModelRegistry:
    """Stores model versions under `versions/` and a numbered release history under `releases/`.

    The latest release determines the production version. Each release is one small file published
    atomically, so readers see either the old version or the new one. Nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        # Releases are immutable, so cache each one after the first read.
        self._read: dict[str | None, Release] = {None: Release()}

    def add(
        self,
        version: str,
        model: PipelineModel,
        metrics: Mapping[str, Any] | None = None,
        training_metadata: Mapping[str, Any] | None = None,
    ) -> None:
        """Save a new version with its settings and optional `training_metadata`.

        The metrics file is written last and acts as the completion marker.
        """
        if self.has(version):
            raise FileExistsError(f"model version {version} exists already")
        save_model(self.spark, model, self.model_path(version))
        settings = {**_get_model_settings(model), **(training_metadata or {})}
        write_record(self.spark, self._settings_path(version), settings)
        publish_record(self.spark, self._metrics_path(version), metrics or {})

    def has(self, version: str) -> bool:
        """Return whether a version has been fully saved."""
        return exists(self.spark, self._metrics_path(version))

    def versions(self) -> list[str]:
        """List all fully saved versions, with numbers and dates in natural sort order."""
        names = list_names(self.spark, f"{self.path}/versions")
        return sorted(filter(self.has, names), key=len)

    def model_path(self, version: str) -> str:
        """Return the path of a version's saved model."""
        return f"{self.path}/versions/{version}/model"

    def load(self, version: str) -> PipelineModel:
        """Load the model for a version."""
        return load_model(self.model_path(version))

    def load_all(self, versions: Collection[str]) -> dict[str, PipelineModel]:
        """Load the models for several versions in parallel."""
        return dict(
            zip(versions, in_parallel(self.spark, self.load, versions), strict=True)
        )

    def metrics(self, version: str) -> dict[str, Any]:
        """Return the metrics saved with a version."""
        return read_record(self.spark, self._metrics_path(version))

    def settings(self, version: str) -> dict[str, Any]:
        """Return the training settings saved with a version."""
        return read_record(self.spark, self._settings_path(version))

    def rollout(self) -> Release:
        """Return the current release."""
        return self._release(max(self._releases(), default=None))

    def production(self) -> str | None:
        """Return the production version, if any."""
        return self.rollout().version

    def previous(self) -> str | None:
        """Return the version that `roll_back` would restore, if any."""
        return self._release(self.rollout().replaces).version

    def caused_by(self, cause: str) -> Release | None:
        """Return the first release with the given `cause`, if any."""
        return next(
            (release for release in self._history() if release.cause == cause), None
        )

    def was_released(self, version: str) -> bool:
        """Return whether a version has ever been in production."""
        return any(release.version == version for release in self._history())

    def promote(self, version: str) -> None:
        """Promote a saved version to production. No-op if it is already in production."""
        if not self.has(version):
            raise FileNotFoundError(f"there is no model version {version}")
        if self.production() != version:
            self.release(version)

    def release(self, version: str, cause: str | None = None) -> None:
        """Set the production version, ending any canary and recording the release it replaces."""
        self._publish(
            Release(version, max(self._releases(), default=None), cause=cause)
        )

    def set_canary(
        self, version: str | None, traffic_pct: int, cause: str | None = None
    ) -> None:
        """Route `traffic_pct` % of prospects to a canary, keeping the production version."""
        self._publish(
            self.rollout()._replace(canary=version, canary_pct=traffic_pct, cause=cause)
        )

    def roll_back(self, cause: str | None = None) -> str:
        """Roll back to the previous production version and return its name."""
        previous_release = self._release(self.rollout().replaces)
        if previous_release.version is None:
            raise LookupError("there is no earlier release to roll back to")
        self._publish(
            Release(previous_release.version, previous_release.replaces, cause=cause)
        )
        return previous_release.version

    def _publish(self, release: Release) -> None:
        number = len(self._releases()) + 1
        publish_record(
            self.spark, f"{self.path}/releases/{number:08d}.json", release._asdict()
        )

    def _history(self) -> list[Release]:
        return [self._release(name) for name in self._releases()]

    def _releases(self) -> list[str]:
        return list_names(self.spark, f"{self.path}/releases")

    def _release(self, name: str | None) -> Release:
        if name not in self._read:
            self._read[name] = Release(
                **read_record(self.spark, f"{self.path}/releases/{name}")
            )
        return self._read[name]

    def _metrics_path(self, version: str) -> str:
        return f"{self.path}/versions/{version}/metrics.json"

    def _settings_path(self, version: str) -> str:
        return f"{self.path}/versions/{version}/settings.json"


def fit_missing_versions(
    registry: ModelRegistry,
    leads_by_version: Mapping[str, DataFrame],
    top_labels: int | None = None,
) -> None:
    """Fit and register a random forest for each version, skipping those already saved."""

    def fit_and_register(version: str) -> None:
        registry.add(
            version,
            fit_model(
                leads_by_version[version], spec=FeatureSpec(top_labels=top_labels)
            ),
        )

    in_parallel(
        registry.spark,
        fit_and_register,
        [version for version in leads_by_version if not registry.has(version)],
    )


def _get_model_settings(model: PipelineModel) -> dict[str, Any]:
    classifier = model.stages[-1]
    supported_params = {
        key: name for name, key in _PARAM_NAMES.items() if classifier.hasParam(name)
    }
    settings = {
        key: classifier.getOrDefault(name) for key, name in supported_params.items()
    }
    feature_metadata = {
        "features": get_feature_columns(model),
        "width": get_vector_size(model),
    }
    return {"learner": type(classifier).__name__, **settings, **feature_metadata}
