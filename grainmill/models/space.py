"""Model families and their hyperparameter search space."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

FOREST, BOOSTING, LOGISTIC = "rf", "gbm", "lr"
MODEL_SEED = 42
TREE_BINS = 32

Value = int | float | str


@dataclass(frozen=True)
class Candidate:
    """A model family and the hyperparameters to fit it with."""

    family: str
    params: Mapping[str, Value]

    def text_params(self) -> dict[str, str]:
        """Return the parameters serialized as strings for storage."""
        return {name: str(value) for name, value in self.params.items()}

    @property
    def leaf_size(self) -> int | None:
        """The effective minimum number of rows per leaf, or None for logistic regression.

        Spark ML limits only the size of leaves. Requiring half of `min_samples_split` in each child keeps
        smaller nodes from being split.
        """
        if self.family == LOGISTIC:
            return None
        return max(
            self.params.get("min_samples_leaf", 1),
            math.ceil(self.params.get("min_samples_split", 2) / 2),
        )

    def features_per_node(self, n_features: int) -> int:
        """Return the number of features to consider at each split."""
        if self.family != FOREST:
            return n_features
        return max(
            1,
            math.ceil(
                {"sqrt": math.sqrt, "log2": math.log2}[
                    self.params.get("max_features", "sqrt")
                ](n_features)
            ),
        )


@dataclass(frozen=True)
class Dimension:
    """A hyperparameter range from `low` to `high`, addressed by a normalized position in [0, 1].

    Positions map uniformly onto a linear or logarithmic axis. Integers get equal-width intervals,
    and index into `names` for categorical parameters.
    """

    low: float
    high: float
    is_log: bool = False
    is_whole: bool = False
    names: tuple[str, ...] | None = None

    @classmethod
    def one_of(cls, *names: str) -> "Dimension":
        """Create a categorical dimension with the given choices."""
        return cls(0, len(names) - 1, is_whole=True, names=names)

    @property
    def start(self) -> float:
        """The axis coordinate of position 0."""
        return self._on_axis(self.low - self.is_whole / 2)

    @property
    def width(self) -> float:
        """The distance along the axis from position 0 to position 1."""
        return self._on_axis(self.high + self.is_whole / 2) - self.start

    def at(self, position: float) -> Value:
        """Return the value at a normalized position. Floats are rounded to six significant digits."""
        coord = self.start + position * self.width
        value = min(max(math.exp(coord) if self.is_log else coord, self.low), self.high)
        if self.names:
            return self.names[round(value)]
        return round(value) if self.is_whole else float(f"{value:.6g}")

    def place_of(self, value: Value) -> float:
        """Return the normalized position of a value; the inverse of `at`."""
        return (
            self._on_axis(self.names.index(value) if self.names else value) - self.start
        ) / self.width

    def parse(self, text: str) -> Value:
        """Parse a parameter value from its stored string."""
        if self.names:
            return text
        return int(text) if self.is_whole else float(text)

    def _on_axis(self, value: float) -> float:
        return math.log(value) if self.is_log else value


# Hyperparameter ranges for each family. Bounds are inclusive.
SEARCH_SPACE = {
    FOREST: {
        "n_estimators": Dimension(200, 500, is_whole=True),
        "max_depth": Dimension(6, 30, is_whole=True),
        "min_samples_split": Dimension(2, 8, is_whole=True),
        "min_samples_leaf": Dimension(1, 4, is_whole=True),
        "max_features": Dimension.one_of("sqrt", "log2"),
    },
    BOOSTING: {
        "n_estimators": Dimension(100, 500, is_whole=True),
        "learning_rate": Dimension(0.02, 0.3, is_log=True),
        "max_depth": Dimension(3, 8, is_whole=True),
        "subsample": Dimension(0.6, 1.0),
    },
    LOGISTIC: {"C": Dimension(0.1, 10.0, is_log=True)},
}
