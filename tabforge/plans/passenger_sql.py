"""Reference SQL for the passenger jobs, for checking them against DuckDB.

Each constant states in plain SQL what one job returns, over views named
``passenger_train`` and ``passenger_test``.  They are tests, not the
implementation: the jobs build Spark plans directly.
"""

from __future__ import annotations

from tabforge.functions.names import TITLE_GROUPS

TRAIN_COLS = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked"]
TEXT_COLS = ["name", "sex", "ticket", "cabin", "embarked"]
INT_COLS = ["survived", "pclass", "sibsp", "parch"]
DOUBLE_COLS = ["age", "fare"]
_COLS = ", ".join(TRAIN_COLS)

# Lehmer-style key hash on passenger_id.
_KEY_HASH = "(((passenger_id % 2147483647) * 48271 % 2147483647) * 48271 % 2147483647)"

TAGGED_TRAIN_SQL = f"SELECT {_COLS}, 'train' AS mark FROM passenger_train"

ALIGNED_TEST_SQL = (
    "SELECT passenger_id, CAST(0 AS INTEGER) AS survived, pclass, name, sex, age, sibsp, parch, ticket, fare, "
    "cabin, embarked FROM passenger_test"
)

STACKED_HALVES_SQL = f"{TAGGED_TRAIN_SQL} UNION ALL SELECT *, 'test' AS mark FROM ({ALIGNED_TEST_SQL})"

HALVES_BY_TAG_SQL = f"SELECT mark AS half, {_COLS} FROM ({STACKED_HALVES_SQL}) WHERE mark IN ('train', 'test')"

KEY_HASH_PARTS_SQL = (
    f"SELECT passenger_id, CASE WHEN {_KEY_HASH} % 10000 < 7000 THEN 'train' ELSE 'test' END AS part "
    "FROM passenger_train"
)

KEY_HASH_FOLDS_SQL = (
    f"SELECT passenger_id, survived, CAST({_KEY_HASH} % 4 AS INTEGER) AS fold "
    "FROM passenger_train WHERE survived IS NOT NULL"
)

DROPPED_RENAMED_SQL = (
    "SELECT passenger_id, survived AS label, pclass, sex, age, sibsp, parch, fare, cabin, embarked FROM passenger_train"
)


def _null_rows(table: str, columns: list[str], extra: str = "") -> str:
    parts = [
        f"SELECT {extra}'{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_count FROM {table}"
        for c in columns
    ]
    return " UNION ALL ".join(parts)


TRAIN_NULL_COUNTS_SQL = (
    f"SELECT column_name, null_count FROM ({_null_rows('passenger_train', TRAIN_COLS)})"
)

NULL_COUNTS_BY_HALF_SQL = (
    "SELECT half, column_name, rows, null_count, CAST(null_count AS DOUBLE) / rows AS null_share FROM ("
    + _null_rows("passenger_train", TRAIN_COLS, "'train' AS half, ")
    + " UNION ALL "
    + _null_rows("passenger_test", [c for c in TRAIN_COLS if c != "survived"], "'test' AS half, ")
    + ")"
)

SPARSE_COLUMN_REPORT_SQL = (
    "SELECT column_name, CASE WHEN rows > 0 THEN CAST(null_count AS DOUBLE) / rows ELSE 0.0 END AS null_share, "
    "column_name IN ('age', 'fare') AS exempt, "
    "(CASE WHEN rows > 0 THEN CAST(null_count AS DOUBLE) / rows ELSE 0.0 END) > 0.5 "
    "AND column_name NOT IN ('age', 'fare') AS dropped FROM ("
    + _null_rows(f"({STACKED_HALVES_SQL})", TRAIN_COLS)
    + ")"
)

EMBARKED_COUNTS_SQL = "SELECT embarked AS value, count(*) AS n FROM passenger_train GROUP BY embarked"

MOST_FREQUENT_SEX_SQL = (
    "WITH c AS (SELECT sex AS value, count(*) AS n FROM passenger_train GROUP BY sex) "
    "SELECT value, n FROM c WHERE n = (SELECT max(n) FROM c)"
)


def _mode(table: str, col: str) -> str:
    return (
        f"(SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} "
        f"ORDER BY count(*) DESC, {col} ASC LIMIT 1)"
    )


TOP_TEXT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_mode('passenger_train', c)} AS top_value, "
    f"coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM passenger_train WHERE {c} IS NOT NULL GROUP BY {c})), 0) AS n"
    for c in TEXT_COLS
)

LABEL_CLASSES_SQL = (
    "SELECT survived AS label_value, count(*) AS n, "
    "(SELECT count(*) FROM passenger_train WHERE survived IS NULL) AS null_rows "
    "FROM passenger_train WHERE survived IS NOT NULL GROUP BY survived"
)

# On these tables the 5% rule drops age and cabin.
TRAIN_WITHOUT_SPARSE_SQL = (
    "SELECT passenger_id, survived, pclass, name, sex, sibsp, parch, ticket, fare, embarked FROM passenger_train"
)

# On these tables the train-fitted 0.5 rule drops cabin only.
HALVES_WITHOUT_SPARSE_SQL = (
    "SELECT 'train' AS half, passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, embarked "
    "FROM passenger_train UNION ALL "
    "SELECT 'test' AS half, passenger_id, CAST(NULL AS INTEGER), pclass, name, sex, age, sibsp, parch, ticket, fare, "
    "embarked FROM passenger_test"
)


def _fill(stats_table: str, col: str) -> str:
    """Fill expression for ``col`` with statistics from ``stats_table``."""
    if col in TEXT_COLS:
        return f"coalesce({col}, {_mode(stats_table, col)}) AS {col}"
    if col in DOUBLE_COLS:
        return f"coalesce({col}, (SELECT avg({col}) FROM {stats_table})) AS {col}"
    if col == "passenger_id":
        return f"coalesce({col}, (SELECT CAST(trunc(avg({col})) AS BIGINT) FROM {stats_table})) AS {col}"
    return f"coalesce({col}, (SELECT CAST(trunc(avg({col})) AS INTEGER) FROM {stats_table})) AS {col}"


MEAN_FILLED_TRAIN_SQL = "SELECT " + ", ".join(
    _fill("passenger_train", c) if c in DOUBLE_COLS else c for c in TRAIN_COLS
) + " FROM passenger_train"

MODE_FILLED_TRAIN_SQL = "SELECT " + ", ".join(
    _fill("passenger_train", c) if c == "embarked" else c for c in TRAIN_COLS
) + " FROM passenger_train"

_STACKED = f"({STACKED_HALVES_SQL})"

STACKED_FILLED_SQL = (
    f"WITH s AS {_STACKED} SELECT " + ", ".join(_fill("s", c) for c in TRAIN_COLS) + ", mark FROM s"
)

TRAIN_FILLED_HALVES_SQL = (
    "WITH h AS (SELECT *, 'train' AS half FROM passenger_train UNION ALL "
    "SELECT passenger_id, CAST(NULL AS INTEGER) AS survived, pclass, name, sex, age, sibsp, parch, ticket, fare, "
    "cabin, embarked, 'test' AS half FROM passenger_test) SELECT "
    + ", ".join(c if c in ("passenger_id", "survived") else _fill("passenger_train", c) for c in TRAIN_COLS)
    + ", half FROM h"
)

_CLEAN_COLS = [c for c in TRAIN_COLS if c != "cabin"]

# On these tables the stacked 0.5 rule drops cabin only.
CLEAN_PASSENGERS_SQL = (
    f"WITH s AS {_STACKED} SELECT " + ", ".join(_fill("s", c) for c in _CLEAN_COLS) + ", mark FROM s"
)

NAMES_WITHOUT_SPACES_SQL = "SELECT passenger_id, replace(name, ' ', '') AS name_nospace FROM passenger_train"

SURNAMES_SQL = "SELECT passenger_id, trim(split_part(name, ',', 1), ' ') AS surname FROM passenger_train"

_RAW_TITLE = (
    "CASE WHEN strpos(replace(name, ' ', ''), ',') > 0 "
    "THEN split_part(split_part(replace(name, ' ', ''), ',', 2), '.', 1) END"
)
_GROUP = "CASE raw_title " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in TITLE_GROUPS.items()) + " END"

RAW_TITLES_SQL = f"SELECT passenger_id, {_RAW_TITLE} AS raw_title FROM passenger_train"

TITLE_GROUPS_SQL = f"SELECT passenger_id, raw_title, {_GROUP} AS title_group FROM ({RAW_TITLES_SQL})"

TITLE_GROUP_COUNTS_SQL = (
    f"SELECT title_group, raw_title, count(*) AS n FROM ({TITLE_GROUPS_SQL}) GROUP BY title_group, raw_title"
)

UNPARSED_NAMES_SQL = (
    "WITH b AS (SELECT 'train' AS half, passenger_id, name FROM passenger_train UNION ALL "
    "SELECT 'test', passenger_id, name FROM passenger_test), "
    f"t AS (SELECT half, passenger_id, name, {_RAW_TITLE} AS raw_title FROM b) "
    "SELECT half, passenger_id, name, raw_title, CASE WHEN name IS NULL THEN 'null_name' "
    "WHEN strpos(name, ',') = 0 THEN 'no_comma' ELSE 'unknown_title' END AS reason "
    f"FROM t WHERE ({_GROUP}) IS NULL"
)

_MOTHER = "CASE WHEN sex = 'female' AND age > 18 AND parch > 0 THEN 'True' ELSE 'False' END"

MOTHER_FLAGS_SQL = f"SELECT passenger_id, sex, age, parch, {_MOTHER} AS mother FROM passenger_train"

FAMILY_SIZES_SQL = "SELECT passenger_id, sibsp, parch, sibsp + parch + 1 AS family_size FROM passenger_train"

FAMILY_BUCKETS_SQL = (
    "SELECT passenger_id, family_size, CASE WHEN family_size > 2 THEN 'Family' ELSE 'No_Family' END AS family "
    "FROM (SELECT passenger_id, sibsp + parch + 1 AS family_size FROM passenger_train)"
)

DERIVED_FEATURES_SQL = (
    f"WITH c AS ({CLEAN_PASSENGERS_SQL}), r AS (SELECT *, {_RAW_TITLE} AS raw_title FROM c) "
    "SELECT passenger_id, survived AS label, pclass, sex, age, sibsp, parch, fare, embarked, mark, "
    f"{_GROUP} AS title, {_MOTHER} AS mother, sibsp + parch + 1 AS family_size, "
    "CASE WHEN sibsp + parch + 1 > 2 THEN 'Family' ELSE 'No_Family' END AS family FROM r"
)

_CATEGORIES = ["sex", "embarked", "title", "mother", "family"]


def _ranks(source: str, col: str) -> str:
    return (
        f"(SELECT {col} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {col} ASC) - 1 AS DOUBLE) AS r "
        f"FROM {source} WHERE {col} IS NOT NULL GROUP BY {col})"
    )


def _indexes(fit_rows: str, apply_rows: str, keep: str) -> str:
    joins = " ".join(f"LEFT JOIN {_ranks(fit_rows, c)} AS r_{c} ON a.{c} = r_{c}.v" for c in _CATEGORIES)
    cols = ", ".join(
        f"coalesce(r_{c}.r, (SELECT CAST(count(DISTINCT {c}) AS DOUBLE) FROM {fit_rows})) AS {c}_index"
        for c in _CATEGORIES
    )
    return f"SELECT {keep}, {cols} FROM {apply_rows} AS a {joins}"


CATEGORY_INDEXES_SQL = f"WITH d AS ({DERIVED_FEATURES_SQL}) " + _indexes("d", "d", "a.passenger_id, a.mark")

TRAIN_FITTED_INDEXES_SQL = (
    f"WITH d AS ({DERIVED_FEATURES_SQL}), tr AS (SELECT * FROM d WHERE mark = 'train'), "
    "te AS (SELECT * FROM d WHERE mark = 'test') " + _indexes("tr", "te", "a.passenger_id")
)


def _profile_row(col: str) -> str:
    role = "categorical" if col in TEXT_COLS else "numeric"
    floating = col in DOUBLE_COLS
    nan = f"count(*) FILTER (WHERE isnan({col}))" if floating else "0"
    if floating:
        mean = f"avg({col}) FILTER (WHERE NOT isnan({col}))"
    elif role == "numeric":
        mean = f"CAST(avg({col}) AS DOUBLE)"
    else:
        mean = "CAST(NULL AS DOUBLE)"
    mode = _mode("passenger_train", col) if role == "categorical" else "CAST(NULL AS VARCHAR)"
    return (
        f"SELECT '{col}' AS column_name, '{role}' AS role, count(*) AS rows, count(*) - count({col}) AS null_count, "
        f"CAST({nan} AS BIGINT) AS nan_count, count(DISTINCT {col}) AS distinct_count, {mean} AS mean, "
        f"{mode} AS mode FROM passenger_train"
    )


PASSENGER_COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile_row(c) for c in TRAIN_COLS)


_NUMERIC_FEATURES = ["pclass", "age", "sibsp", "parch", "fare", "family_size"]
_SLOTS = [f"{c}_index" for c in _CATEGORIES] + [f"CAST({c} AS DOUBLE)" for c in _NUMERIC_FEATURES]

ASSEMBLED_FEATURES_SQL = (
    f"WITH d AS ({DERIVED_FEATURES_SQL}), i AS ("
    + _indexes("d", "d", "a.passenger_id, a.mark, a.label, " + ", ".join(f"a.{c}" for c in _NUMERIC_FEATURES))
    + f") SELECT passenger_id, mark, label, [{', '.join(_SLOTS)}] AS features FROM i"
)


def _scaled(n: int) -> str:
    return "[" + ", ".join(
        f"CASE WHEN hi{k} = lo{k} THEN 0.5 ELSE (features[{k}] - lo{k}) / (hi{k} - lo{k}) END" for k in range(1, n + 1)
    ) + "]"


def _ranges(source: str, n: int) -> str:
    return "SELECT " + ", ".join(f"min(features[{k}]) AS lo{k}, max(features[{k}]) AS hi{k}" for k in range(1, n + 1)) + f" FROM {source}"


MINMAX_SCALED_SQL = (
    f"WITH f AS ({ASSEMBLED_FEATURES_SQL}), r AS ({_ranges('f', len(_SLOTS))}) "
    f"SELECT passenger_id, mark, {_scaled(len(_SLOTS))} AS scaled FROM f, r"
)

TRAIN_FITTED_MINMAX_SQL = (
    f"WITH f AS ({ASSEMBLED_FEATURES_SQL}), tr AS (SELECT * FROM f WHERE mark = 'train'), "
    f"r AS ({_ranges('tr', len(_SLOTS))}) "
    f"SELECT passenger_id, {_scaled(len(_SLOTS))} AS scaled FROM f, r WHERE mark = 'test'"
)

EMBARKED_ONE_HOT_SQL = (
    f"WITH d AS ({DERIVED_FEATURES_SQL}), i AS ({_indexes('d', 'd', 'a.passenger_id, a.mark')}), "
    "k AS (SELECT count(DISTINCT embarked) AS k FROM d) "
    "SELECT passenger_id, mark, embarked_index, "
    "list_transform(range(k.k), lambda x: CASE WHEN x = embarked_index THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END) "
    "AS embarked_onehot FROM i, k"
)


def _z(col: str) -> str:
    return (
        f"CASE WHEN s_{col} = 0 OR s_{col} IS NULL THEN (CASE WHEN {col} IS NOT NULL THEN 0.0 END) "
        f"ELSE ({col} - m_{col}) / s_{col} END AS {col}_z"
    )


STANDARD_SCORES_SQL = (
    f"WITH d AS ({DERIVED_FEATURES_SQL}), s AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in ["age", "fare", "family_size"])
    + f" FROM d) SELECT passenger_id, mark, {_z('age')}, {_z('fare')}, {_z('family_size')} FROM d, s"
)


SURVIVAL_BY_TITLE_CLASS_SQL = (
    f"SELECT {_GROUP} AS title_group, pclass, count(*) AS n, CAST(sum(survived) AS BIGINT) AS survivors, "
    "CAST(sum(survived) AS DOUBLE) / count(*) AS survival_rate "
    f"FROM (SELECT *, {_RAW_TITLE} AS raw_title FROM passenger_train WHERE survived IS NOT NULL) "
    "GROUP BY 1, 2"
)
