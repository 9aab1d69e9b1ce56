"""Training and monitoring configuration, loaded from JSON. Defaults are bundled with this package."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from importlib import resources
from pathlib import Path

from riskloom.models.estimators import ModelSpec
from riskloom.models.fitting import Effort
from riskloom.operators.splits import SplitWindow, build_rolling_windows

WINDOW_MODES = ("absolute", "relative")


def _read(path: str | None, default_filename: str) -> dict:
    config_file = Path(path) if path else resources.files(__name__) / default_filename
    return json.loads(config_file.read_text(encoding="utf-8"))


@dataclass(frozen=True)
class TrainingConfig:
    """Monthly model specs and their training and evaluation windows.

    Windows are ``train``, ``validation``, ``test`` and any number of out-of-time windows prefixed with ``oot``.
    Every loan type in the train window becomes a feature; ``loan_type_features`` limits this to the N most frequent.
    """

    window_mode: str
    absolute_windows: tuple[SplitWindow, ...]
    relative_months: Mapping[str, int]
    min_validation_samples: int
    models: Mapping[str, ModelSpec]
    loan_type_features: int | None = None
    effort: Effort = Effort()

    @classmethod
    def load(cls, path: str | None = None) -> "TrainingConfig":
        settings = _read(path, "training.json")
        windows = tuple(
            SplitWindow(name, date.fromisoformat(start), date.fromisoformat(end))
            for name, (start, end) in settings["absolute_windows"].items()
        )
        models = {
            model_id: ModelSpec.from_settings(spec)
            for model_id, spec in settings["models"].items()
        }
        budget = Effort(**settings.get("effort", {}))
        return cls(
            **{
                **settings,
                "absolute_windows": windows,
                "models": models,
                "effort": budget,
            }
        )

    def windows(self, run_date: date, mode: str | None = None) -> list[SplitWindow]:
        """Return the fixed windows or, in ``relative`` mode, rolling windows counted back from ``run_date``."""
        mode = mode or self.window_mode
        if mode not in WINDOW_MODES:
            raise ValueError(f"window mode must be one of {WINDOW_MODES}, not {mode!r}")
        return (
            list(self.absolute_windows)
            if mode == "absolute"
            else build_rolling_windows(run_date, self.relative_months)
        )


@dataclass(frozen=True)
class MetricThresholds:
    """Lower bounds for a metric: ``critical`` is the business threshold and ``warning`` the data science threshold.

    A drop of more than ``max_drop`` relative to ``baseline``, a model version column, also triggers a warning.
    """

    priority: str
    warning: float
    critical: float | None = None
    baseline: str | None = None
    max_drop: float | None = None


@dataclass(frozen=True)
class Thresholds:
    """Per-metric thresholds. Only metrics with a priority in ``deciding_priorities`` can trigger an action."""

    metrics: Mapping[str, MetricThresholds]
    deciding_priorities: tuple[str, ...]

    @classmethod
    def load(cls, path: str | None = None) -> "Thresholds":
        settings = _read(path, "thresholds.json")
        metrics = {
            name: MetricThresholds(**thresholds)
            for name, thresholds in settings["metrics"].items()
        }
        return cls(metrics, tuple(settings["deciding_priorities"]))
