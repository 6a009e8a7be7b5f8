"""The passenger recipe: constants and DataFrame steps shared by all passenger jobs.

Steps, in order: stack the halves, drop mostly-NULL columns, fill NULLs by
type, derive title / mother / family features, then encode and model.
Imputation precedes derivation, so the mother flag sees filled ages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.features import family_bucket, family_size, mother_flag
from tabforge.functions.names import title_group
from tabforge.operators.cleaning import MixedImputer, SparseColumnDropper
from tabforge.operators.datasets import TAG_COL, drop_rename, union_train_test
from tabforge.operators.profile import split_roles
from tabforge.sources.tables import read_table

TRAIN_TABLE = "passenger_train"
TEST_TABLE = "passenger_test"
FEED_TABLE = "manifest_feed"

ID = "passenger_id"
LABEL = "survived"
MODEL_LABEL = "label"
POSITIVE = 1

# Sparse-column rule of the recipe: drop a column more than half NULL,
# except the two numeric columns the model relies on.
SPARSE_THRESHOLD = 0.5
SPARSE_EXEMPT = ("age", "fare")
# What the rule drops from passenger records: few exports know the cabin.
SPARSE_COLUMNS = ("cabin",)

# Columns replaced by derived features.
DROPPED_AFTER_DERIVE = ("ticket", "name", "surname", "name_split")

# Forest tuning grid and settings of the recipe.
GRID_MAX_BINS = (25, 50, 75)
GRID_MAX_DEPTH = (4, 6, 8)
NUM_TREES = 100
NUM_FOLDS = 4
UNTUNED_MAX_BINS = 100
UNTUNED_MAX_DEPTH = 5
SEED = 42


def load_halves(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, TRAIN_TABLE), read_table(spark, data_dir, TEST_TABLE)


def stack(train: DataFrame, test: DataFrame | None, label_fill: object = None) -> DataFrame:
    """Tagged ``UNION ALL`` of both halves; absent test labels become ``label_fill``."""
    return union_train_test(train, test, LABEL, label_fill)


def cleaning_model(
    fit_rows: DataFrame,
    exempt: Sequence[str] = SPARSE_EXEMPT,
    keep: Sequence[str] = (TAG_COL,),
    threshold: float = SPARSE_THRESHOLD,
) -> PipelineModel:
    """The sparse-column dropper and the imputer, fitted on ``fit_rows``.

    ``keep`` columns are neither dropped nor filled (tag, and where wanted
    the id and label).
    """
    dropper = SparseColumnDropper(threshold, list(exempt) + list(keep)).fit(fit_rows)
    kept = dropper.transform(fit_rows)
    return PipelineModel([dropper, MixedImputer(exclude=list(keep)).fit(kept)])


def fit_cleaning(
    fit_rows: DataFrame,
    exempt: Sequence[str] = SPARSE_EXEMPT,
    keep: Sequence[str] = (TAG_COL,),
    threshold: float = SPARSE_THRESHOLD,
) -> Callable[[DataFrame], DataFrame]:
    """Like :func:`cleaning_model`, as a function that cleans any DataFrame."""
    return cleaning_model(fit_rows, exempt, keep, threshold).transform


def derive(cleaned: DataFrame, name_col: str = "name") -> DataFrame:
    """Add title, mother, family_size and family; drop name and ticket; label rename.

    Works on any table with the passenger columns; columns it does not use
    are carried through unchanged.
    """
    derived = cleaned.withColumns(
        {
            "title": title_group(F.col(name_col)),
            "mother": mother_flag("sex", "age", "parch"),
            "family_size": family_size("sibsp", "parch"),
            "family": family_bucket(family_size("sibsp", "parch")),
        }
    )
    return drop_rename(derived, DROPPED_AFTER_DERIVE, {LABEL: MODEL_LABEL})


def feature_roles(derived: DataFrame, exclude: Sequence[str] = (ID, MODEL_LABEL, TAG_COL)) -> tuple[list[str], list[str]]:
    """(categorical, numeric) feature columns of a derived table, in schema order."""
    return split_roles(derived.schema, exclude)


def cleaned_stacked(spark: SparkSession, data_dir: str, label_fill: object = 0, fill_label: bool = True) -> DataFrame:
    """Both halves stacked and cleaned with statistics from the stacked rows.

    ``label_fill=0`` with ``fill_label`` reproduces the classic recipe, where
    unlabelled rows get label 0 and NULL labels are imputed like any column.
    ``label_fill=None, fill_label=False`` keeps unknown labels NULL, which is
    what model training needs.
    """
    train, test = load_halves(spark, data_dir)
    stacked = stack(train, test, label_fill)
    keep = (TAG_COL,) if fill_label else (TAG_COL, LABEL)
    return fit_cleaning(stacked, keep=keep)(stacked)


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived passenger rows of both halves with unknown labels left NULL."""
    return derive(cleaned_stacked(spark, data_dir, label_fill=None, fill_label=False))
