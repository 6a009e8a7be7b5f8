"""Shaping train/test halves: tag, validate, align, stack, split and fold.

All operators here are narrow transformations (projections, filters,
``UNION ALL``) except where noted; none shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.hashing import hash_fold, hash_part

TAG_COL = "mark"


def q(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def has_column(df: DataFrame, name: str, case_sensitive: bool = True) -> bool:
    """Schema check without triggering analysis errors."""
    if case_sensitive:
        return name in df.columns
    return name.lower() in {c.lower() for c in df.columns}


def tag_origin(df: DataFrame, tag: str, tag_col: str = TAG_COL) -> DataFrame:
    """Add a constant tag column naming the rows' origin half.

    Refuses to overwrite: a column already named ``tag_col`` in any letter
    case raises ``ValueError``.
    """
    if has_column(df, tag_col, case_sensitive=False):
        raise ValueError(f"input already has a column named {tag_col!r} (in some letter case)")
    return df.withColumn(tag_col, F.lit(tag))


def compare_schemas(train: T.StructType, test: T.StructType) -> list[dict]:
    """Column-by-column comparison of two schemas, by exact name.

    Returns one dict per name found in either schema (train's order first,
    then test-only names) with ``in_train``, ``in_test``, SQL type names and a
    ``status`` of same / type_differs / train_only / test_only.
    """
    tr = {f.name: f.dataType.simpleString() for f in train.fields}
    te = {f.name: f.dataType.simpleString() for f in test.fields}
    names = [f.name for f in train.fields] + [f.name for f in test.fields if f.name not in tr]
    rows = []
    for n in names:
        a, b = tr.get(n), te.get(n)
        if a is not None and b is not None:
            status = "same" if a == b else "type_differs"
        elif a is not None:
            status = "train_only"
        else:
            status = "test_only"
        rows.append(
            {
                "column_name": n,
                "in_train": a is not None,
                "in_test": b is not None,
                "train_type": a,
                "test_type": b,
                "status": status,
            }
        )
    return rows


SCHEMA_DIFF_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("in_train", T.BooleanType(), False),
        T.StructField("in_test", T.BooleanType(), False),
        T.StructField("train_type", T.StringType(), True),
        T.StructField("test_type", T.StringType(), True),
        T.StructField("status", T.StringType(), False),
    ]
)


def schema_differences(spark: SparkSession, train: DataFrame, test: DataFrame) -> DataFrame:
    """:func:`compare_schemas` as a DataFrame.  Only schemas are read."""
    return spark.createDataFrame(compare_schemas(train.schema, test.schema), SCHEMA_DIFF_SCHEMA)


_WHOLE_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}
_EXACT_DIGITS = {T.FloatType: 6, T.DoubleType: 15}  # decimal digits that each always keeps


def common_type(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The narrowest type that holds every value of both unchanged; None if there is none.

    Whole numbers join floating ones only where those have the digits for them, so
    a ``bigint`` and a ``double`` have no common type.  Text holds anything.
    """
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType) or isinstance(b, T.StringType):
        return b
    if isinstance(a, T.StringType):
        return a
    digits = [_digits(t) for t in (a, b)]
    floating = [t for t in (a, b) if type(t) in _EXACT_DIGITS]
    if None in digits:
        return None
    if len(floating) == 2:
        return T.DoubleType()
    whole, scale = (max(d[i] for d in digits) for i in (0, 1))
    if floating:
        other = next(t for t in (a, b) if type(t) not in _EXACT_DIGITS)
        if isinstance(other, (T.ByteType, T.ShortType)):
            return floating[0]
        fits = isinstance(other, T.IntegerType) or sum(_digits(other)) <= _EXACT_DIGITS[T.DoubleType]
        return T.DoubleType() if fits else None
    if not any(isinstance(t, T.DecimalType) for t in (a, b)):
        return a if digits[0] >= digits[1] else b
    return T.DecimalType(whole + scale, scale) if whole + scale <= 38 else None


def _digits(kind: T.DataType) -> tuple[int, int] | None:
    """Digits before and after the decimal point; None for types that are no numbers."""
    if isinstance(kind, T.DecimalType):
        return kind.precision - kind.scale, kind.scale
    if type(kind) in _WHOLE_DIGITS:
        return _WHOLE_DIGITS[type(kind)], 0
    return (0, 0) if type(kind) in _EXACT_DIGITS else None


def widen_to(train: DataFrame, test: DataFrame) -> DataFrame:
    """``train`` with each column in the type that holds the values of both halves."""
    test_types = {f.name: f.dataType for f in test.schema.fields}
    common = {f.name: common_type(f.dataType, test_types.get(f.name, f.dataType)) for f in train.schema.fields}
    wider = {
        f.name: F.col(q(f.name)).cast(common[f.name])
        for f in train.schema.fields
        if common[f.name] not in (None, f.dataType)
    }
    return train.withColumns(wider) if wider else train


def align_to(
    test: DataFrame,
    train_schema: T.StructType,
    label: str | None,
    label_fill: object = None,
    check_types: bool = False,
) -> DataFrame:
    """Give ``test`` the train schema's columns, in train's order, bound by name.

    A missing label column is added as ``label_fill`` cast to the label's
    type (a typed NULL by default).  A test column train lacks, or a train
    column other than the label that test lacks, raises ``ValueError``
    naming it.  With ``check_types`` differing types are errors too;
    otherwise test values are cast to train's types, which must be able to hold
    them: a cast that could lose digits or fail raises ``ValueError`` too.
    """
    test_cols = set(test.columns)
    train_cols = [f.name for f in train_schema.fields]
    extra = [c for c in test.columns if c not in set(train_cols)]
    missing = [c for c in train_cols if c not in test_cols and c != label]
    if extra or missing:
        parts = []
        if extra:
            parts.append(f"test-only columns {extra}")
        if missing:
            parts.append(f"train columns missing from test {missing}")
        raise ValueError("train and test columns differ: " + "; ".join(parts))
    test_types = {f.name: f.dataType for f in test.schema.fields}
    exprs = []
    for f in train_schema.fields:
        if f.name not in test_cols:
            exprs.append(F.lit(label_fill).cast(f.dataType).alias(f.name))
            continue
        if test_types[f.name] == f.dataType:
            exprs.append(F.col(q(f.name)))
        elif check_types or common_type(f.dataType, test_types[f.name]) != f.dataType:
            raise ValueError(
                f"column {f.name!r} is {f.dataType.simpleString()} in train "
                f"but {test_types[f.name].simpleString()} in test"
            )
        else:
            exprs.append(F.col(q(f.name)).cast(f.dataType).alias(f.name))
    return test.select(*exprs)


def union_train_test(
    train: DataFrame,
    test: DataFrame | None,
    label: str | None,
    label_fill: object = None,
    tag_col: str = TAG_COL,
    tags: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """Stack tagged halves (``UNION ALL``, duplicates kept) after aligning test.

    Where the halves differ in type, both take the narrowest one that changes no
    value; where there is none, such as for ``bigint`` and ``double``, that is an error.
    ``label_fill`` is what an absent test label becomes; ``0`` reproduces the
    classic placeholder, the default NULL keeps unlabelled rows recognisable.
    """
    if test is None:
        return tag_origin(train, tags[0], tag_col)
    train = widen_to(train, test)
    left = tag_origin(train, tags[0], tag_col)
    right = tag_origin(align_to(test, train.schema, label, label_fill), tags[1], tag_col)
    return left.unionByName(right)


def split_by_tag(
    df: DataFrame, tag_col: str = TAG_COL, tags: tuple[str, str] = ("train", "test")
) -> tuple[DataFrame, DataFrame]:
    """Filter a stacked table back into its two halves, dropping the tag."""
    if tag_col not in df.columns:
        raise ValueError(f"no tag column {tag_col!r}")
    a = df.where(F.col(tag_col) == F.lit(tags[0])).drop(tag_col)
    b = df.where(F.col(tag_col) == F.lit(tags[1])).drop(tag_col)
    return a, b


def _check_ratio(ratio: float) -> None:
    if ratio > 1 or ratio < 0:
        raise ValueError(f"train share {ratio} out of bounds [0, 1]")


def random_part(ratio: float = 0.7, seed: int = 42, names: tuple[str, str] = ("train", "test")):
    """Column giving each row a seeded random part; one pass, no sort.

    The same seed over the same data and partitioning gives the same split.
    Ratios 0 and 1 leave one part empty.
    """
    _check_ratio(ratio)
    return F.when(F.rand(seed) < F.lit(float(ratio)), F.lit(names[0])).otherwise(F.lit(names[1]))


def split_random(df: DataFrame, ratio: float = 0.7, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Seeded random ``ratio : 1 - ratio`` split into two DataFrames."""
    _check_ratio(ratio)
    if ratio in (0.0, 1.0):
        empty = df.limit(0)
        return (df, empty) if ratio == 1.0 else (empty, df)
    a, b = df.randomSplit([ratio, 1.0 - ratio], seed)
    return a, b


def split_by_key_hash(
    df: DataFrame, key: str, ratio: float = 0.7, method: str = "lehmer"
) -> tuple[DataFrame, DataFrame]:
    """Reproducible split by a hash of ``key``: copies of a row share a part."""
    part = hash_part(F.col(q(key)), ratio, method=method)
    return df.where(part == "train"), df.where(part == "test")


def assign_folds(df: DataFrame, key: str, num_folds: int = 4, fold_col: str = "fold", method: str = "lehmer") -> DataFrame:
    """Add ``fold_col`` = hash(key) mod ``num_folds``."""
    return df.withColumn(fold_col, hash_fold(F.col(q(key)), num_folds, method))


def drop_rename(df: DataFrame, drop: Iterable[str] = (), rename: dict[str, str] | None = None) -> DataFrame:
    """Drop and rename columns; names that are absent are ignored."""
    out = df.drop(*[c for c in drop if c in df.columns])
    if rename:
        out = out.withColumnsRenamed({k: v for k, v in rename.items() if k in out.columns})
    return out
