"""Reference SQL for the loan-application jobs, over a view named ``applicants``."""

from __future__ import annotations

TEXT = ["outcome", "branch", "product", "employment", "notes"]
COLUMNS = {
    "applicant_id": "numeric",
    "outcome": "categorical",
    "branch": "categorical",
    "product": "categorical",
    "employment": "categorical",
    "age": "numeric",
    "annual_income": "numeric",
    "loan_amount": "numeric",
    "term_months": "numeric",
    "has_guarantor": "categorical",
    "applied_on": "other",
    "credit_score": "numeric",
    "notes": "categorical",
}


def _mode_text(col: str) -> str:
    return (
        f"(SELECT CAST({col} AS VARCHAR) FROM applicants WHERE {col} IS NOT NULL GROUP BY {col} "
        f"ORDER BY count(*) DESC, CAST({col} AS VARCHAR) ASC LIMIT 1)"
    )


def _profile_row(col: str, role: str) -> str:
    nan = f"count(*) FILTER (WHERE isnan({col}))" if col == "annual_income" else "0"
    if col == "annual_income":
        mean = f"avg({col}) FILTER (WHERE NOT isnan({col}))"
    elif role == "numeric":
        mean = f"CAST(avg({col}) AS DOUBLE)"
    else:
        mean = "CAST(NULL AS DOUBLE)"
    mode = _mode_text(col) if role == "categorical" else "CAST(NULL AS VARCHAR)"
    return (
        f"SELECT '{col}' AS column_name, '{role}' AS role, count(*) AS rows, count(*) - count({col}) AS null_count, "
        f"CAST({nan} AS BIGINT) AS nan_count, count(DISTINCT {col}) AS distinct_count, {mean} AS mean, "
        f"{mode} AS mode FROM applicants"
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile_row(c, r) for c, r in COLUMNS.items())

MEAN_FILLED_TYPED_SQL = (
    "SELECT applicant_id, outcome, branch, product, employment, "
    "coalesce(age, (SELECT CAST(trunc(avg(age)) AS INTEGER) FROM applicants)) AS age, "
    "CASE WHEN annual_income IS NULL OR isnan(annual_income) THEN "
    "(SELECT avg(annual_income) FILTER (WHERE NOT isnan(annual_income)) FROM applicants) "
    "ELSE annual_income END AS annual_income, "
    "loan_amount, term_months, has_guarantor, applied_on, "
    "coalesce(credit_score, (SELECT CAST(trunc(avg(credit_score)) AS INTEGER) FROM applicants)) AS credit_score, "
    "notes FROM applicants"
)


def _mode_fill(col: str) -> str:
    return (
        f"coalesce({col}, (SELECT {col} FROM applicants WHERE {col} IS NOT NULL GROUP BY {col} "
        f"ORDER BY count(*) DESC, {col} ASC LIMIT 1)) AS {col}"
    )


MODE_FILLED_TYPED_SQL = (
    f"SELECT applicant_id, {_mode_fill('outcome')}, {_mode_fill('branch')}, {_mode_fill('product')}, "
    f"{_mode_fill('employment')}, age, annual_income, loan_amount, term_months, {_mode_fill('has_guarantor')}, "
    f"applied_on, credit_score, {_mode_fill('notes')} FROM applicants"
)

LABEL_INDEX_SQL = (
    "SELECT outcome AS label_value, count(*) AS n, "
    "CAST(row_number() OVER (ORDER BY count(*) DESC, outcome ASC) - 1 AS DOUBLE) AS label_index "
    "FROM applicants WHERE outcome IS NOT NULL GROUP BY outcome"
)

DECODED_LABELS_SQL = (
    f"WITH r AS ({LABEL_INDEX_SQL}) SELECT a.applicant_id, a.outcome, r.label_index AS outcome_index, "
    "r.label_value AS decoded FROM applicants a JOIN r ON a.outcome = r.label_value"
)

# Mann-Whitney form of the ROC area: each positive scores the negatives below
# it plus half the negatives tied with it.
CREDIT_SCORE_AUC_SQL = (
    "WITH s AS (SELECT credit_score AS s, outcome = 'approved' AS pos FROM applicants "
    "WHERE outcome IS NOT NULL AND credit_score IS NOT NULL), "
    "g AS (SELECT s, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS n FROM s GROUP BY s), "
    "c AS (SELECT p, n, coalesce(sum(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) "
    "AS below FROM g) "
    "SELECT CAST(sum(p * (below + 0.5 * n)) AS DOUBLE) / (CAST(sum(p) AS DOUBLE) * CAST(sum(n) AS DOUBLE)) AS auc, "
    "CAST(sum(p) AS BIGINT) AS n_pos, CAST(sum(n) AS BIGINT) AS n_neg FROM c"
)
