"""SQL expressions for sums and ratios. By warehouse convention, an empty sum is 0 and division by zero is null."""

from __future__ import annotations

MONEY_TYPE = "DECIMAL(18,2)"
MONEY_TOTAL_TYPE = "DECIMAL(28,2)"


def total(expression: str, where: str | None = None) -> str:
    """Sum the expression over rows matching `where`, defaulting to 0 when there are no non-null values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({expression}){filter_clause}, 0)"


def money_total(expression: str, where: str | None = None) -> str:
    """Return `total` cast to the standard decimal type for monetary totals."""
    return f"CAST({total(expression, where)} AS {MONEY_TOTAL_TYPE})"


def array_sum(array: str, result_type: str = MONEY_TOTAL_TYPE) -> str:
    """Sum the non-null elements of an array, returning 0 for an empty or null array."""
    zero = f"CAST(0 AS {result_type})"
    merge_lambda = (
        f"(so_far, item) -> CAST(so_far + coalesce(item, 0) AS {result_type})"
    )
    return f"coalesce(aggregate({array}, {zero}, {merge_lambda}), {zero})"


def ratio(numerator: str, denominator: str) -> str:
    """Return the unrounded ratio, or null if the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def ratio_of_sums(numerator: str, denominator: str) -> str:
    """Return `ratio` for floating-point monetary sums, treating a near-zero denominator as zero."""
    return f"IF(abs({denominator}) >= 1e-6, {ratio(numerator, denominator)}, NULL)"


def compare_ratio(
    numerator: str, denominator: str, comparison: str, threshold: float
) -> str:
    """Compare a ratio of exact numerics to a threshold by cross-multiplying; null if the denominator is zero."""
    scaled_threshold = f"{threshold} * ({denominator})"
    return (
        f"CASE WHEN ({denominator}) > 0 THEN ({numerator}) {comparison} {scaled_threshold} "
        f"WHEN ({denominator}) < 0 THEN {scaled_threshold} {comparison} ({numerator}) END"
    )


def round_for_comparison(expression: str, places: int = 10) -> str:
    """Round off floating-point error so that a comparison does not depend on summation order."""
    return f"round({expression}, {places})"


def round_money_for_comparison(expression: str) -> str:
    """Apply `round_for_comparison` with fewer decimal places, as monetary amounts have larger error than ratios."""
    return round_for_comparison(expression, 6)


def divide_rounded(numerator: str, denominator: str) -> str:
    """Divide two exact numerics and round to an integer, with ties away from zero.

    Integer division avoids double rounding: decimal division first rounds to a fixed scale, which can change the result.
    """
    magnitude = (
        f"((2 * abs({numerator}) + abs({denominator})) DIV (2 * abs({denominator})))"
    )
    return f"CASE WHEN ({denominator}) <> 0 THEN int(sign({numerator}) * sign({denominator})) * {magnitude} END"


def ntile_from_rank(rank: str, size: str, num_buckets: int) -> str:
    """Return the 1-based NTILE bucket for a rank among `size` rows, with larger buckets first."""
    base_size = f"({size} DIV {num_buckets})"
    num_large_buckets = f"({size} % {num_buckets})"
    large_bucket_rows = f"({num_large_buckets} * ({base_size} + 1))"
    return (
        f"int(CASE WHEN {rank} <= {large_bucket_rows} THEN ({rank} - 1) DIV ({base_size} + 1) "
        f"ELSE {num_large_buckets} + ({rank} - 1 - {large_bucket_rows}) DIV {base_size} END + 1)"
    )
