"""Column expressions for term weights, vector norms and ratios."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, sqrt, try_divide

from lexiloupe.errors import InvalidSettings


def sublinear_tf(tf: Column | str) -> Column:
    """Compute 1 + ln(tf), which dampens the weight of repeated terms."""
    return 1 + log(tf)


def smooth_idf(doc_freq: Column, n_docs: Column | int) -> Column:
    """Compute 1 + ln((1 + n_docs) / (1 + doc_freq)). MLlib's IDF omits the leading 1."""
    return 1 + log((lit(n_docs) + 1.0) / (doc_freq + 1.0))


def raw_tfidf() -> Column:
    """Compute the unnormalised TF-IDF weight from the `tf` and `idf` columns."""
    return sublinear_tf("tf") * col("idf")


def require_norm(norm: str) -> str:
    """Return `norm` if it is supported, otherwise raise `InvalidSettings`."""
    if norm not in ("l2", "l1", "max"):
        raise InvalidSettings(f"norm must be l2, l1 or max, not {norm!r}")
    return norm


def vector_norm(value: Column, norm: str, window: WindowSpec | None = None) -> Column:
    """Compute the `l2`, `l1` or `max` norm of `value` per group, or over `window` if given."""
    if require_norm(norm) == "l2":
        agg_expr = F.sum(value * value)
    elif norm == "l1":
        agg_expr = F.sum(F.abs(value))
    else:
        agg_expr = F.max(F.abs(value))
    if window is not None:
        agg_expr = agg_expr.over(window)
    return sqrt(agg_expr) if norm == "l2" else agg_expr


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))
