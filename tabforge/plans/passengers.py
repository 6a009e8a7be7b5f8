"""Passenger data-preparation jobs: loading, profiling, cleaning and features.

Every job takes ``(spark, data_dir)``, reads the passenger tables from
``data_dir`` and returns a lazy DataFrame.  Jobs that learn statistics
(fill values, dropped columns, category ranks) run those small aggregate
jobs eagerly and return the lazy projection that applies them.
"""

from __future__ import annotations

from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.features import family_bucket as family_bucket_expr
from tabforge.functions.features import family_size as family_size_expr
from tabforge.functions.features import mother_flag as mother_expr
from tabforge.functions.hashing import hash_fold, hash_part
from tabforge.functions.names import TITLE_GROUPS, raw_title, recode_values, strip_spaces as strip_expr, surname
from tabforge.operators import profile
from tabforge.operators.cleaning import MixedImputer, SparseColumnDropper
from tabforge.operators.datasets import (
    TAG_COL,
    align_to,
    drop_rename as drop_rename_op,
    random_part,
    schema_differences,
    tag_origin as tag_origin_op,
)
from tabforge.operators.encoding import FrequencyIndexer, features_array, one_hot, standardize
from tabforge.operators.modeling import label_class_counts, require_two_classes
from tabforge.operators.sketches import heavy_hitters
from tabforge.plans import recipe
from tabforge.plans.recipe import ID, LABEL, MODEL_LABEL, load_halves

CATEGORY_COLS = ["sex", "embarked", "title", "mother", "family"]
INDEX_COLS = [f"{c}_index" for c in CATEGORY_COLS]
NUMERIC_FEATURES = ["pclass", "age", "sibsp", "parch", "fare", "family_size"]
TEXT_COLS = ["name", "sex", "ticket", "cabin", "embarked"]


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_halves(spark, data_dir)[0]


def _halves_with_half(train: DataFrame, test: DataFrame) -> DataFrame:
    """Both halves with a leading ``half`` column, test aligned to train (label NULL)."""
    a = train.select(F.lit("train").alias("half"), *train.columns)
    aligned = align_to(test, train.schema, LABEL, None)
    b = aligned.select(F.lit("test").alias("half"), *aligned.columns)
    return a.unionByName(b)


# ------------------------------------------------------------ names & flags


def strip_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names with every U+0020 removed (tabs and other white space kept)."""
    return _train(spark, data_dir).select(ID, strip_expr("name").alias("name_nospace"))


def extract_surname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surname: text before the first comma, trimmed of spaces."""
    return _train(spark, data_dir).select(ID, surname("name").alias("surname"))


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw title between the first comma and the following dot, spaces removed."""
    return _train(spark, data_dir).select(ID, raw_title("name").alias("raw_title"))


def recode_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw title and its title group (NULL when unknown)."""
    t = raw_title("name")
    return _train(spark, data_dir).select(ID, t.alias("raw_title"), recode_values(t, TITLE_GROUPS).alias("title_group"))


def title_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (title group, raw title), NULLs included: coverage of the lookup."""
    t = raw_title("name")
    return (
        _train(spark, data_dir)
        .select(recode_values(t, TITLE_GROUPS).alias("title_group"), t.alias("raw_title"))
        .groupBy("title_group", "raw_title")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def survival_by_title_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled passengers, survivors and survival rate per title group and travel class.

    Shows how much signal the title feature carries beyond class; NULL title
    groups (unknown titles, unparsable names) form their own group.
    """
    labelled = _train(spark, data_dir).where(F.col(LABEL).isNotNull())
    return (
        labelled.groupBy(recode_values(raw_title("name"), TITLE_GROUPS).alias("title_group"), "pclass")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(LABEL)).cast("bigint").alias("survivors"))
        .withColumn("survival_rate", F.col("survivors") / F.col("n"))
    )


def unparsed_names_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of either half whose name yields no title group, with the reason."""
    train, test = load_halves(spark, data_dir)
    both = train.select(F.lit("train").alias("half"), ID, "name").unionByName(
        test.select(F.lit("test").alias("half"), ID, "name")
    )
    t = raw_title("name")
    reason = (
        F.when(F.col("name").isNull(), F.lit("null_name"))
        .when(F.instr(F.col("name"), ",") == 0, F.lit("no_comma"))
        .otherwise(F.lit("unknown_title"))
    )
    return both.where(recode_values(t, TITLE_GROUPS).isNull()).select(
        "half", ID, "name", t.alias("raw_title"), reason.alias("reason")
    )


def mother_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """'True' for adult women travelling with parents or children, as stored."""
    return _train(spark, data_dir).select(ID, "sex", "age", "parch", mother_expr("sex", "age", "parch").alias("mother"))


def family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """sibsp + parch + 1 (NULL when either is NULL)."""
    return _train(spark, data_dir).select(ID, "sibsp", "parch", family_size_expr("sibsp", "parch").alias("family_size"))


def family_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Family' when family size exceeds 2, else 'No_Family'."""
    fs = family_size_expr("sibsp", "parch")
    return _train(spark, data_dir).select(ID, fs.alias("family_size"), family_bucket_expr(fs).alias("family"))


# ------------------------------------------------------------ halves


def tag_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows tagged ``mark = 'train'`` (refuses an existing mark column)."""
    return tag_origin_op(_train(spark, data_dir), "train")


def validate_train_test_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column comparison of the halves' schemas."""
    train, test = load_halves(spark, data_dir)
    return schema_differences(spark, train, test)


def align_test_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test half in train's columns and order, label placeholder 0."""
    train, test = load_halves(spark, data_dir)
    return align_to(test, train.schema, LABEL, 0)


def union_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged halves stacked, duplicates kept, test label placeholder 0."""
    train, test = load_halves(spark, data_dir)
    return recipe.stack(train, test, 0)


def split_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked table split back into halves by tag, in one filtered pass."""
    stacked = union_train_test(spark, data_dir)
    cols = [c for c in stacked.columns if c != TAG_COL]
    return stacked.where(F.col(TAG_COL).isin("train", "test")).select(F.col(TAG_COL).alias("half"), *cols)


def split_random(spark: SparkSession, data_dir: str, ratio: float = 0.7, seed: int = recipe.SEED) -> DataFrame:
    """Seeded random 70/30 part per row."""
    return _train(spark, data_dir).select(ID, random_part(ratio, seed).alias("part"))


def split_by_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 70/30 part per row from a hash of passenger_id."""
    return _train(spark, data_dir).select(ID, hash_part(ID, 0.7).alias("part"))


def assign_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 0-3 per labelled row from a hash of passenger_id."""
    return (
        _train(spark, data_dir)
        .where(F.col(LABEL).isNotNull())
        .select(ID, LABEL, hash_fold(ID, recipe.NUM_FOLDS).alias("fold"))
    )


def drop_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helper and text columns dropped, survived renamed to label."""
    return drop_rename_op(_train(spark, data_dir), recipe.DROPPED_AFTER_DERIVE, {LABEL: MODEL_LABEL})


# ------------------------------------------------------------ profiling


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column of the labelled table, one pass."""
    return profile.null_counts(_train(spark, data_dir))


def null_counts_by_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and NULL share per column, per half."""
    train, test = load_halves(spark, data_dir)
    a = profile.null_shares(train).select(F.lit("train").alias("half"), "*")
    b = profile.null_shares(test).select(F.lit("test").alias("half"), "*")
    return a.unionByName(b).select("half", "column_name", "rows", "null_count", "null_share")


def sparse_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL share of each stacked column and whether the 0.5 rule drops it."""
    stacked = union_train_test(spark, data_dir)
    cols = [c for c in stacked.columns if c != TAG_COL]
    return profile.sparse_column_report(stacked, recipe.SPARSE_THRESHOLD, recipe.SPARSE_EXEMPT, cols)


def value_counts(spark: SparkSession, data_dir: str, column: str = "embarked") -> DataFrame:
    """Rows per port of embarkation, NULL group included."""
    return profile.value_counts(_train(spark, data_dir), column)


def most_frequent_values(spark: SparkSession, data_dir: str, column: str = "sex") -> DataFrame:
    """Every value of sex tied for the highest count, NULL group included."""
    return profile.most_frequent_values(_train(spark, data_dir), column)


def top_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent non-NULL value of each text column, ties to the smallest."""
    return profile.top_values(_train(spark, data_dir), TEXT_COLS)


def passenger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role, NULL/NaN counts, distinct count, mean and mode of every labelled-table column."""
    return profile.column_profile(_train(spark, data_dir))


def approx_distinct_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct-count estimate per column, one pass."""
    return profile.approx_distinct(_train(spark, data_dir))


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy hitters (>= 1% of rows) of name, ticket and cabin from bounded sketches."""
    return heavy_hitters(_train(spark, data_dir), ["name", "ticket", "cabin"], min_share=0.01, max_error=0.001)


def label_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label class with the NULL-label count; fails unless two classes exist."""
    train = _train(spark, data_dir)
    classes, nulls = label_class_counts(train, LABEL)
    require_two_classes(classes, LABEL)
    return spark.createDataFrame(
        [(int(v), int(n), int(nulls)) for v, n in classes], "label_value int, n bigint, null_rows bigint"
    )


# ------------------------------------------------------------ cleaning


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns more than 5% NULL dropped from the labelled table."""
    train = _train(spark, data_dir)
    return SparseColumnDropper(0.05).fit(train).transform(train)


def drop_sparse_fit_train_apply_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse columns chosen on the train half, dropped from both halves."""
    train, test = load_halves(spark, data_dir)
    model = SparseColumnDropper(recipe.SPARSE_THRESHOLD, [*recipe.SPARSE_EXEMPT, LABEL]).fit(train)
    return model.transform(_halves_with_half(train, test))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL ages and fares filled with their means."""
    train = _train(spark, data_dir)
    return MixedImputer(["age", "fare"]).fit(train).transform(train)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL ports filled with the most frequent port."""
    train = _train(spark, data_dir)
    return MixedImputer(["embarked"]).fit(train).transform(train)


def impute_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the stacked halves filled by type, statistics from the stack."""
    stacked = union_train_test(spark, data_dir)
    return MixedImputer(exclude=[TAG_COL]).fit(stacked).transform(stacked)


def impute_fit_train_apply_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values learned on the train half only, applied to both halves."""
    train, test = load_halves(spark, data_dir)
    model = MixedImputer(exclude=[ID, LABEL]).fit(train)
    both = _halves_with_half(train, test)
    return model.transform(both).select(*train.columns, "half")


def clean_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recipe's cleaning: stack, drop mostly-NULL columns, fill from the stack."""
    return recipe.cleaned_stacked(spark, data_dir, label_fill=0, fill_label=True)


def derive_passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with title group, mother flag, family size and bucket."""
    return recipe.derive(clean_passengers(spark, data_dir))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each derived feature column, from the tables' schemas alone."""
    derived = recipe.derive(recipe.stack(*load_halves(spark, data_dir)).drop(*recipe.SPARSE_COLUMNS))
    return profile.column_roles_frame(spark, derived, exclude=[MODEL_LABEL, TAG_COL])


# ------------------------------------------------------------ encoding


def _indexed(spark: SparkSession, data_dir: str, fit_on_train: bool = False):
    derived = derive_passenger_features(spark, data_dir)
    fit_rows = derived.where(F.col(TAG_COL) == "train") if fit_on_train else derived
    model = FrequencyIndexer(CATEGORY_COLS, INDEX_COLS).fit(fit_rows)
    return derived, model


def index_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency rank of each category value over both halves."""
    derived, model = _indexed(spark, data_dir)
    return model.transform(derived).select(ID, TAG_COL, *INDEX_COLS)


def index_categoricals_fit_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks learned on the train half, applied to test rows (unseen/NULL -> k)."""
    derived, model = _indexed(spark, data_dir, fit_on_train=True)
    return model.transform(derived.where(F.col(TAG_COL) == "test")).select(ID, *INDEX_COLS)


def _assembled(spark: SparkSession, data_dir: str) -> DataFrame:
    derived, model = _indexed(spark, data_dir)
    return model.transform(derived).select(
        ID, TAG_COL, MODEL_LABEL, features_array(INDEX_COLS + NUMERIC_FEATURES).alias("features")
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed categories then numeric columns packed into one double array."""
    return _assembled(spark, data_dir)


def _as_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("_v", array_to_vector("features"))


def _minmax(assembled: DataFrame, fit_rows: DataFrame, apply_rows: DataFrame) -> DataFrame:
    scaler = MinMaxScaler(inputCol="_v", outputCol="_s").fit(_as_vector(fit_rows))
    return scaler.transform(_as_vector(apply_rows)).withColumn("scaled", vector_to_array("_s"))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature slot rescaled to [0, 1] over both halves (constant slots: 0.5)."""
    a = _assembled(spark, data_dir)
    return _minmax(a, a, a).select(ID, TAG_COL, "scaled")


def minmax_fit_train_apply_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot ranges learned on the train half, applied unclipped to test rows."""
    a = _assembled(spark, data_dir)
    return _minmax(a, a.where(F.col(TAG_COL) == "train"), a.where(F.col(TAG_COL) == "test")).select(ID, "scaled")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port index as a 0/1 array dropping the last (NULL/unseen) slot."""
    derived, model = _indexed(spark, data_dir)
    k = model.category_count("embarked")
    return model.transform(derived).select(
        ID, TAG_COL, "embarked_index", one_hot(F.col("embarked_index"), k).alias("embarked_onehot")
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of age, fare and family size over both halves."""
    derived = derive_passenger_features(spark, data_dir)
    cols = ["age", "fare", "family_size"]
    return standardize(derived, cols).select(ID, TAG_COL, *[f"{c}_z" for c in cols])
