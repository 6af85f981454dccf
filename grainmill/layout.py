"""Key, feature and label column definitions for feature tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from grainmill.errors import UnusableDataError

# Names of the columns that jobs add to a feature table.
RESERVED_NAMES = (
    "split",
    "fold",
    "copies",
    "label_code",
    "features",
    "probability",
    "predicted",
    "sample_no",
)
# Column names that would collide with the label in count and chart outputs.
RESERVED_LABEL_NAMES = (
    "n",
    "n_rows",
    "quota",
    "feature",
    "position",
    "value",
    "bin",
    "pair",
    "counts",
)


def _is_usable_name(name: str) -> bool:
    return (
        name.lower() not in RESERVED_NAMES
        and not name.startswith("_")
        and not set(name) & set(".`")
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


@dataclass(frozen=True)
class Layout:
    """Column roles of a feature table. `keys` is empty for a table without a row id."""

    keys: tuple[str, ...]
    features: tuple[str, ...]
    label: str

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str] = ()) -> "Layout":
        """Infer the layout, using the last column as the label and all other non-key columns as features."""
        *non_label_columns, label = df.columns
        if invalid_names := [name for name in df.columns if not _is_usable_name(name)]:
            raise UnusableDataError(
                f"rename {invalid_names}: a column may not hold . or `, begin with _, or be one of {RESERVED_NAMES}"
            )
        if label.lower() in RESERVED_LABEL_NAMES:
            raise UnusableDataError(
                f"rename {label!r}: the label may not be one of {RESERVED_LABEL_NAMES}"
            )
        if missing_keys := [key for key in keys if key not in non_label_columns]:
            raise UnusableDataError(
                f"key columns {missing_keys} are not among {non_label_columns}"
            )
        features = tuple(name for name in non_label_columns if name not in keys)
        if not features or not set(features) <= set(numeric_columns(df)):
            raise UnusableDataError(
                f"expected numeric features before the label, found {df.dtypes}"
            )
        return cls(tuple(keys), features, label)

    @property
    def columns(self) -> tuple[str, ...]:
        """All column names, with the label last."""
        return (*self.keys, *self.features, self.label)

    @property
    def identity(self) -> tuple[str, ...]:
        """Columns that uniquely identify a cleaned row: the keys, or all columns if there are no keys."""
        return self.keys or self.columns


GRAINS = Layout(
    keys=("grain_id",),
    features=(
        "area",
        "perimeter",
        "major_axis",
        "minor_axis",
        "eccentricity",
        "convex_area",
        "extent",
    ),
    label="variety",
)

# The served model and its positive class. Logged probabilities refer to this variety.
MODEL_NAME = "grain-sorter"
POSITIVE_VARIETY = "Toskal"
